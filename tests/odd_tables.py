"""Generate a small, dirty market dataset for tests. All IDs, names and invalid values are synthetic."""

import random
from datetime import date, datetime, timedelta, timezone
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from lastro import schemas
from lastro.queries.audits import DAILY_NUMERIC_FIELDS

FUND_IDS = [
    "00731954000954",
    *(f"{index * 1234565:08d}000100" for index in range(1, 9)),
    "123",
]
MONTH_ENDS = [
    "2023-02-28",
    "2023-12-31",
    "2024-1-31",
    "2024-02-29",
    "2024-06-30",
    "2024-07-31",
]
BAD_IDS = [None, "", "sem id", " "]
BAD_DATES = [None, "", "2023-02-30", "31/01/2024", " 2024-01-31", "2024-01-31\n"]
BAD_DATES += ["20240131", "2024"]
BAD_NUMBERS = [
    None,
    "",
    " ",
    "-",
    "NaN",
    "inf",
    "1d",
    "0x1p3",
    "1e999",
    "0",
    "-7.5",
    "1,5",
    " 3. ",
]
LABELS = [None, "", "-", "Ações", "Ações", "ações ", 'Crédito, "A"\r\nB', " ", "😀"]
ASSET_TYPES = [None, "", "Não classificado", "Ação", "Dívida", " "]
ISSUERS = [
    None,
    "",
    "Banco A",
    " BANCO a ",
    'Cia. "B"; S.A.\nFilial',
    " ",
    "N/A",
    "C\\",
]

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "binary": pa.binary(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def write_tables(output_dir: Path, **tables: list[dict]) -> str:
    """Write all input tables as Parquet; tables that are not provided are written empty."""
    for table_name in (schemas.REGISTRY, schemas.LANDED_FILES, *schemas.LINE_FIELDS):
        columns = (
            column.split()
            for column in schemas.get_input_schema(table_name).split(", ")
        )
        schema = pa.schema(
            {name: _ARROW_TYPES[data_type] for name, data_type in columns}
        )
        arrow_table = pa.Table.from_pylist(tables.get(table_name, []), schema)
        pq.write_table(arrow_table, output_dir / f"{table_name}.parquet")
    return str(output_dir)


def write_random_market(output_dir: Path, seed: int = 7) -> str:
    """Write a random market dataset generated from ``seed``."""
    generator = _MarketDataGenerator(seed)
    daily_rows = generator.repeated(list(generator.daily_lines()))
    return write_tables(
        output_dir,
        fund_registry=list(generator.registry()),
        inf_diario=[
            {**row, "line_id": line_id} for line_id, row in enumerate(daily_rows)
        ],
        b3_planilhas=generator.repeated([generator.exchange_row() for _ in range(150)]),
        cda_blc=generator.repeated(list(generator.portfolio_lines())),
        cda_pl=generator.monthly("cda_fi_%s.zip", "vl_patrim_liq"),
        perfil_mensal=generator.monthly(
            "perfil_mensal_fi_%s.csv",
            *(f"nr_cotst_{name}" for name in schemas.HOLDER_BUCKETS),
        ),
        inf_mensal_cotistas=generator.monthly(
            "inf_mensal_fi_%s.zip", "qt_cotistas", "vl_patrim_liq"
        ),
        inf_mensal_carteira=[
            {
                **row,
                **generator.description(),
                "cod_isin": generator.choice([None, "null", "X1", "X2"]),
            }
            for row in generator.monthly(
                "inf_mensal_fi_%s.zip", "vl_merc_pos_final", "qt_pos_final"
            )
        ],
        landed_files=[
            {
                "file_path": path,
                "landed_at": generator.landed_at(),
                "size_bytes": 0,
                "file_bytes": b"",
            }
            for path in (
                "cda_fi_202301.zip",
                "a/b/cda_fi_202301.zip",
                "a/CDA_FI_202301.ZIP",
            )
        ],
    )


class _MarketDataGenerator(random.Random):
    def mostly(self, default, edge_cases):
        return self.choice(edge_cases) if self.random() < 0.06 else default

    def repeated(self, rows):
        rows += self.sample(rows, len(rows) // 8)
        self.shuffle(rows)
        return rows

    def landed_at(self):
        return datetime(2023, 1, 1, tzinfo=timezone.utc) + timedelta(
            days=self.randrange(800)
        )

    def amount(self):
        typical_amounts = [
            "100",
            "2.5",
            "1.234,56",
            "25E-1",
            f"{self.uniform(1, 9999):.2f}",
        ]
        return self.mostly(self.choice(typical_amounts), BAD_NUMBERS)

    def filing(self, fund_id, report_date, file_name_template):
        formatted_id = f"{fund_id[:2]}.{fund_id[2:8]}/{fund_id[8:]} "
        raw_id = self.mostly(self.choice([fund_id, formatted_id]), BAD_IDS)
        fund_class_id, legacy_fund_id = self.choice(
            [(raw_id, "999"), (None, raw_id), ("", raw_id)]
        )
        return {
            "file_name": file_name_template
            % self.mostly("202401", ["202407", "202211", "x"]),
            "landed_at": self.landed_at(),
            "cnpj_fundo_classe": fund_class_id,
            "cnpj_fundo": legacy_fund_id,
            "dt_comptc": self.mostly(str(report_date), BAD_DATES),
        }

    def description(self):
        return {
            "tp_ativo": self.choice(ASSET_TYPES),
            "tp_aplic": self.choice(ASSET_TYPES),
            "emissor": self.choice(ISSUERS),
        }

    def registry(self):
        fund_ids = [
            *FUND_IDS[:7],
            FUND_IDS[-1],
            f"{FUND_IDS[1][:8]}/{FUND_IDS[1][8:]}",
            "55555555000155",
            *BAD_IDS,
        ]
        for fund_id, entry_no in zip(
            fund_ids, self.sample(range(-5, 10**12), len(fund_ids))
        ):
            attributes = {name: self.choice(LABELS) for name in schemas.FUND_ATTRIBUTES}
            yield {"entry_no": entry_no, "cnpj": fund_id, **attributes}

    def days(self):
        start_dates = (date(2023, 2, 20), date(2024, 2, 20), date(2024, 6, 25))
        return [
            start + timedelta(days=offset)
            for start in start_dates
            for offset in range(14)
        ]

    def daily_lines(self):
        for fund_index, fund_id in enumerate(FUND_IDS):
            for report_date in self.choices(
                self.days()[: 1 if fund_index == 4 else None], k=70
            ):
                nav = (
                    1
                    if fund_index in (2, 3)
                    else self.mostly(self.uniform(1, 1.1), [10.5, 1.5])
                )
                yield {
                    **self.filing(fund_id, report_date, "inf_diario_fi_%s.zip"),
                    **{name: self.amount() for name in DAILY_NUMERIC_FIELDS},
                    "vl_quota": self.mostly(f"{nav:.4f}", BAD_NUMBERS),
                }

    def exchange_row(self):
        fund_id = self.choice(FUND_IDS)
        report_date = self.choice(self.days())
        date_variants = [
            str(report_date),
            f"{report_date.day}/{report_date:%m/%Y}",
            str((report_date - date(1899, 12, 30)).days),
        ]
        return {
            "file_name": "cotas.xlsx",
            "landed_at": self.landed_at(),
            "cnpj_do_fundo": self.mostly(
                self.choice([f"{fund_id}-", f"{int(fund_id)}.0"]), BAD_IDS
            ),
            "data_de_referencia": self.mostly(self.choice(date_variants), BAD_DATES),
            "valor_da_cota": self.mostly(
                self.choice(["1", "1,05", "R$ 1,00"]), BAD_NUMBERS
            ),
            "patrimonio_liquido": self.amount(),
        }

    def portfolio_lines(self):
        for fund_index, fund_id in enumerate(FUND_IDS[:-1]):
            for report_date in (
                MONTH_ENDS[:2] if fund_index == 3 else self.sample(MONTH_ENDS, 4)
            ):
                for asset_code in self.sample(range(13), self.choice([1, 11, 12, 13])):
                    yield {
                        **self.filing(fund_id, report_date, "cda_fi_%s.zip"),
                        **self.description(),
                        self.choice(["ds_ativo", "emissor_ligado"]): self.choice(
                            ISSUERS
                        ),
                        self.choice(["cd_isin", "cd_ativo"]): self.mostly(
                            f"X{asset_code}", [None, ""]
                        ),
                        "cnpj_fundo_classe_cota": self.mostly(None, [*FUND_IDS, "-"]),
                        "vl_merc_pos_final": self.amount(),
                    }

    def monthly(self, file_name_template, *amount_columns):
        filings = (
            self.filing(fund_id, report_date, file_name_template)
            for fund_id in FUND_IDS
            for report_date in self.choices(MONTH_ENDS, k=6)
        )
        return self.repeated(
            [row | {name: self.amount() for name in amount_columns} for row in filings]
        )
