"""Pseudonymize personal data (PII) with realistic keyed surrogates, using only DataFrame functions.

Texts without PII pass through without a shuffle.
"""

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_list,
    concat,
    concat_ws,
    lit,
    monotonically_increasing_id,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    sort_array,
    split,
    struct,
    unhex,
    zip_with,
)

from lastro.llm import personal_data
from lastro.operators.skew import join_lookup
from lastro.storage import Materializer, materialize, scratch_space

_ENTITY_KEYS = ["kind", "identity"]


def replace_personal_data(
    documents: DataFrame, key: bytes, *, max_attempts: int = 64
) -> DataFrame:
    """Replace PII in ``text`` with surrogates and add the replacement count as ``n_replaced``.

    Email and IP addresses, IBANs, and phone, card and social security numbers are detected by
    pattern, and person names by a known given name or a title. A surrogate preserves the original's
    kind, script, format and, for names, gender. Across the whole table, the mapping from entities
    to surrogates is one-to-one, and no surrogate equals an original value. Known given names are
    instead permuted among themselves, and IP addresses are compared without normalization.

    A surname that appears once after a given name or title is replaced throughout that text, even
    on its own or in uppercase. Titles, initials and particles such as "van" are preserved.

    Surrogates depend on ``key`` and, in case of a collision, on the entities in the table. Values
    derived from the key appear in query plans, so treat the event logs as equally sensitive.

    Null and empty texts are unchanged. Duplicate rows and rows with a null id each get a result.
    Other columns are preserved, but an existing ``n_replaced`` is overwritten. Empty input returns
    an empty result. Raises ``RuntimeError`` if an entity has no unique surrogate after
    ``max_attempts`` attempts.
    """
    documents = documents.drop("n_replaced")
    has_mention = personal_data.has_mention(col("text"))
    names = personal_data.extract_name_words(col("text")).alias("names")
    row_and_id = struct("*").alias("row"), monotonically_increasing_id().alias("row_no")
    pii_documents = materialize(
        documents.filter(has_mention).select(*row_and_id, names), "affected"
    )
    with scratch_space() as store:
        mentions = store(_extract_mentions(pii_documents), "mentions")
        surrogates = _assign_surrogates(
            mentions.select(*_ENTITY_KEYS).dropna(), key, max_attempts, store
        )
        rendered = personal_data.render_surrogate(
            col("kind"), col("mention"), col("surrogate"), key
        )
        ordered_replacements = sort_array(collect_list(struct("place", "written")))[
            "written"
        ]
        replacements = materialize(
            join_lookup(mentions, surrogates, _ENTITY_KEYS, "left")
            .withColumn("written", rendered)
            .groupBy("row_no")
            .agg(ordered_replacements.alias("replacements")),
            "replacements",
        )
    segments = split("row.text", personal_data.mention_pattern(col("names")))
    parts = zip_with(
        segments,
        "replacements",
        lambda segment, replacement: concat_ws("", segment, replacement),
    )
    updated_row = col("row").withField("text", array_join(parts, ""))
    return (
        pii_documents.join(replacements, "row_no")
        .select(updated_row.alias("row"), size("replacements").alias("n_replaced"))
        .select("row.*", "n_replaced")
        .union(documents.filter(~has_mention).withColumn("n_replaced", lit(0)))
    )


def hmac_sha256(key: bytes, message: Column) -> Column:
    """Return the hex-encoded HMAC-SHA256 of ``message``."""
    padded_key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(
        64, b"\0"
    )
    inner_key, outer_key = (
        lit(bytes(byte ^ pad for byte in padded_key)) for pad in (0x36, 0x5C)
    )
    inner_hash = unhex(sha2(concat(inner_key, message.cast("binary")), 256))
    return sha2(concat(outer_key, inner_hash), 256)


def _extract_mentions(pii_documents: DataFrame) -> DataFrame:
    matches = regexp_extract_all(
        "row.text", personal_data.mention_pattern(col("names")), 0
    )
    return (
        pii_documents.select("row_no", posexplode(matches).alias("place", "mention"))
        .withColumn("kind", personal_data.classify_mention(col("mention")))
        .withColumn(
            "identity", personal_data.normalize_mention(col("kind"), col("mention"))
        )
    )


def _assign_surrogates(
    entities: DataFrame, key: bytes, max_attempts: int, store: Materializer
) -> DataFrame:
    """Assign a unique ``surrogate`` to each entity.

    Each attempt generates one candidate per pending entity. A candidate is rejected if it equals an
    original value or is already assigned. When candidates collide, the smallest identity gets the
    surrogate. The remaining entities are retried.
    """
    seed = hmac_sha256(key, concat_ws(":", "attempt", *_ENTITY_KEYS))
    surrogate = personal_data.generate_surrogate(
        *map(col, (*_ENTITY_KEYS, "seed", "attempt"))
    )
    pending = store(entities.distinct(), "entities")
    originals = pending.select("kind", col("identity").alias("surrogate"))
    assigned = originals.withColumn("identity", col("surrogate")).limit(0)
    for attempt in range(max_attempts):
        accepted = (
            pending.withColumn("attempt", lit(attempt))
            .withColumn("seed", seed)
            .withColumn("surrogate", surrogate)
            .join(
                originals.union(assigned.drop("identity")),
                ["kind", "surrogate"],
                "left_anti",
            )
            .groupBy("kind", "surrogate")
            .agg(F.min("identity").alias("identity"))
        )
        accepted = store(accepted, "surrogates")
        assigned = assigned.union(accepted)
        pending = store(pending.join(accepted, _ENTITY_KEYS, "left_anti"), "waiting")
        if pending.isEmpty():
            return assigned
    raise RuntimeError(
        f"Some entities found no free surrogate in {max_attempts} attempts."
    )
