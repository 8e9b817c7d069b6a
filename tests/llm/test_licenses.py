import hashlib
import textwrap
from pathlib import Path

import pytest

from lastro.llm.license_texts import KNOWN_DIGESTS, iter_known_texts
from lastro.llm.licenses import read_catalogue, scan_licenses
from tests.llm.support import (
    collect_by_doc_id,
    make_corpus_df,
    make_edge_case_rows,
    generate_text,
)
from tests.support import get_executed_plan

# Location of the full texts of common licenses on Debian-based systems.
SYSTEM_LICENSES_DIR = Path("/usr/share/common-licenses")


def get_license_text(spdx_id: str) -> str:
    return " ".join(
        next(text for name, text in iter_known_texts() if name == spdx_id).split()
    )


def test_matching_normalizes_layout_case_punctuation_copyright_and_spelling(spark):
    mit = get_license_text("MIT")
    bsd = get_license_text("BSD-3-Clause")
    # The copyright holders are fictitious.
    texts = [
        f"The MIT License (MIT)\n\nCopyright (c) 2019 A. Person\n\n{textwrap.fill(mit, 31)}",
        textwrap.indent(f"© Example Ltd\r\n{textwrap.fill(mit.upper(), 70)}", " * "),
        mit.replace("sublicense", "sub-licence")
        .replace('"', "“")
        .replace(" and ", " & "),
        f"Copyright 2001 Someone\nAll rights reserved.\n\n{bsd.replace('HOLDER', 'OWNER')}",
        mit.replace("free of charge", "for a fee"),
        f"{mit} But not on Sundays.",
    ]
    results = collect_by_doc_id(scan_licenses(make_corpus_df(spark, *enumerate(texts))))
    assert [results[n].text_license for n in range(6)] == [
        *["MIT"] * 3,
        "BSD-3-Clause",
        None,
        None,
    ]
    assert [results[n].licenses for n in (3, 4, 5)] == [["BSD-3-Clause"], [], []]


@pytest.mark.skipif(
    not SYSTEM_LICENSES_DIR.is_dir(), reason="The system has no licence texts."
)
def test_matches_long_licenses_by_digest_with_or_without_appendix(spark):
    apache = (SYSTEM_LICENSES_DIR / "Apache-2.0").read_text()
    # The copyright holder is fictitious.
    variants = [
        apache.partition("APPENDIX:")[0],
        apache.replace("[yyyy] [name of copyright owner]", "2021 Example Ltd"),
        apache.replace("[", "{").replace("]", "}").replace("http:", "https:"),
        textwrap.indent(apache.replace("License", "Licence"), "// ").replace(
            "\n", "\r\n"
        ),
        apache.replace("royalty-free", "paid"),
    ]
    texts = [*variants, *(path.read_text() for path in SYSTEM_LICENSES_DIR.iterdir())]
    results = collect_by_doc_id(scan_licenses(make_corpus_df(spark, *enumerate(texts))))
    assert [results[n].text_license for n in range(5)] == [*["Apache-2.0"] * 4, None]
    assert {row.text_license for row in results.values()} >= set(KNOWN_DIGESTS)


def test_detects_licenses_in_paragraphs_and_lines(spark):
    header = textwrap.indent(textwrap.fill(get_license_text("MPL-2.0"), 60), "# ")
    texts = [
        f"{header}\n#\n{generate_text(0, 50)}\nLicensed under CC BY-NC 4.0.",
        f"{generate_text(1, 60_000)}\nReleased under the MIT Licence",
        "It is not released under the MIT License.",
    ]
    scanned_df = scan_licenses(make_corpus_df(spark, *enumerate(texts)))
    results = collect_by_doc_id(scanned_df)
    assert [results[n].licenses for n in range(3)] == [
        ["CC-BY-NC-4.0", "MPL-2.0"],
        ["MIT"],
        [],
    ]
    assert not any(row.text_license for row in results.values())
    assert "Python" not in get_executed_plan(scanned_df)


def test_file_catalogue_handles_duplicate_and_empty_texts(spark, tmp_path):
    for name, text in {
        "B": "Share it, freely.",
        "A": "share it\nfreely",
        "Blank": "...",
    }.items():
        (tmp_path / f"{name}.txt").write_text(text)
    documents_df = make_corpus_df(spark, (1, "SHARE IT FREELY!"), (2, ""))
    results = collect_by_doc_id(
        scan_licenses(documents_df, read_catalogue(spark, str(tmp_path)))
    )
    assert (results[1][2:], results[2][2:]) == (("A", ["A", "B"]), (None, []))


def test_handles_edge_cases_and_empty_input(spark):
    scanned_df = scan_licenses(make_corpus_df(spark, *make_edge_case_rows()))
    results = collect_by_doc_id(scanned_df)
    assert scanned_df.count() == len(results) == 6
    assert {results[n].canonical_sha256 for n in (9000, 9001, 9002)} == {
        hashlib.sha256().hexdigest()
    }
    assert not any(row.licenses for row in results.values())
    assert scan_licenses(make_corpus_df(spark)).isEmpty()
