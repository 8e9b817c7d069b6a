"""Names and schemas of the tables that the library reads and publishes.

Raw tables use lowercased source headers as column names and store values as strings. Published
tables keep the Portuguese names that consumers expect; see the glossary in the README.
"""

REGULATOR = "CVM"
EXCHANGE = "B3"

REGISTRY = "fund_registry"
LANDED_FILES = "landed_files"
DAILY_LINES = "inf_diario"
EXCHANGE_ROWS = "b3_planilhas"
MONTHLY_HOLDING_LINES = "inf_mensal_carteira"
MONTHLY_HOLDER_LINES = "inf_mensal_cotistas"
PORTFOLIO_LINES = "cda_blc"
NET_ASSET_LINES = "cda_pl"
PROFILE_LINES = "perfil_mensal"

# Every CVM file has a fund ID, under its current or legacy header, and a reporting date.
_FILING_KEY = ("cnpj_fundo_classe", "cnpj_fundo", "dt_comptc")

# Source columns to read for each raw table.
LINE_FIELDS = {
    DAILY_LINES: (
        *_FILING_KEY,
        "vl_total",
        "vl_quota",
        "vl_patrim_liq",
        "captc_dia",
        "resg_dia",
        "nr_cotst",
    ),
    EXCHANGE_ROWS: (
        "cnpj_do_fundo",
        "data_de_referencia",
        "valor_da_cota",
        "patrimonio_liquido",
    ),
    MONTHLY_HOLDING_LINES: (
        *_FILING_KEY,
        "tp_aplic",
        "tp_ativo",
        "emissor",
        "cod_isin",
        "vl_merc_pos_final",
        "qt_pos_final",
    ),
    MONTHLY_HOLDER_LINES: (*_FILING_KEY, "qt_cotistas", "vl_patrim_liq"),
    PORTFOLIO_LINES: (
        *_FILING_KEY,
        "tp_aplic",
        "tp_ativo",
        "emissor",
        "ds_ativo",
        "ds_ativo_exterior",
        "nm_fundo_classe_subclasse_cota",
        "emissor_ligado",
        "cd_isin",
        "cd_ativo",
        "cd_ativo_bv_merc",
        "cnpj_fundo_classe_cota",
        "vl_merc_pos_final",
    ),
    NET_ASSET_LINES: (*_FILING_KEY, "vl_patrim_liq"),
    PROFILE_LINES: _FILING_KEY,
}

# Optional struct column in raw and fact tables for passing through unused source columns.
EXTRAS = "extras"

# Maps B3 spreadsheet headers (trimmed and lowercased) to column names.
EXCHANGE_HEADERS = {
    "cnpj do fundo": "cnpj_do_fundo",
    "cnpj": "cnpj_do_fundo",
    "data": "data_de_referencia",
    "data de referência": "data_de_referencia",
    "valor da cota": "valor_da_cota",
    "patrimônio líquido": "patrimonio_liquido",
}

# Profiles can have any number of holder count columns with this prefix; these are the usual ones.
HOLDER_BUCKET_PREFIX = "nr_cotst_"
HOLDER_BUCKETS = ("pf_pb", "pf_varejo", "pj", "banco", "invnr", "distrib", "outro")

FUND_ATTRIBUTES = ("nome", "categoria_cvm", "gestora", "classe_anbima", "grupo_looker")
FUND_COLUMNS = ("cnpj", *FUND_ATTRIBUTES)

FUND_DAY_KEY = ("cnpj", "data_cotacao")
PORTFOLIO_KEY = ("cnpj", "data_referencia")
ASSET_KEY = ("tipo_ativo", "emissor", "isin")

STAGING = "staging"
CURATED = "curated"
LAYERS = (STAGING, CURATED)

DAILY_FACT = "fato_cota_diaria"
HOLDINGS_FACT = "fato_carteira_mensal"
HOLDERS_FACT = "fato_cotistas_mensal"
FUND_DIMENSION = "dim_fundo"

# Maps each table name to the fund attribute it lists or groups by.
SEGMENT_DIMENSIONS = {
    "dim_gestora": "gestora",
    "dim_categoria_cvm": "categoria_cvm",
    "dim_classe_anbima": "classe_anbima",
}
CURATED_TABLES = {
    "curated_cotas_por_categoria": "categoria_cvm",
    "curated_cotas_por_gestora": "gestora",
    "curated_cotas_por_grupo_looker": "grupo_looker",
}

# Published CSV is comma-delimited UTF-8 with a header row. Quotes are escaped by doubling.
CSV_DIALECT = {"header": True, "encoding": "UTF-8", "escape": '"', "lineSep": "\n"}

INDEX_FILE = "index.json"
FUNDS_FOLDER = "funds"

# Record schemas for the series in a fund document, excluding the leading date field, "data".
SERIES_FIELDS = {
    "daily": {
        "valor_cota": "double",
        "patrimonio_liquido": "double",
        "numero_cotistas": "bigint",
        "retorno_pct": "double",
    },
    "cotistas": {"numero_cotistas": "bigint", "patrimonio_liquido": "double"},
    "carteira_por_tipo": {
        "tipo_ativo": "string",
        "valor_mercado": "double",
        "percentual": "double",
    },
    "carteira_por_ativo": {
        "tipo_ativo": "string",
        "emissor": "string",
        "isin": "string",
        "valor_mercado": "double",
        "percentual": "double",
    },
}
SNAPSHOT_FIELDS = {
    "valor_cota": "double",
    "patrimonio_liquido": "double",
    "numero_cotistas": "bigint",
}
# Schemas for top holdings, which have no date field, and for index entries.
TOP_HOLDING_FIELDS = {
    "emissor": "string",
    "isin": "string",
    "tipo_ativo": "string",
    "valor_mercado": "double",
    "percentual": "double",
}
INDEX_FIELDS = {
    **dict.fromkeys(FUND_COLUMNS, "string"),
    "dataset_path": "string",
    "daily_records": "bigint",
    "cotistas_records": "bigint",
    "has_carteira": "boolean",
}


def get_input_schema(table: str) -> str:
    """Return the declared schema of an input table as a DDL string."""
    if table == LANDED_FILES:
        return "file_path string, landed_at timestamp, size_bytes bigint, file_bytes binary"
    if table == REGISTRY:
        return ", ".join(
            ["entry_no bigint", *(f"{name} string" for name in FUND_COLUMNS)]
        )
    columns = ["line_id bigint"] if table == DAILY_LINES else []
    columns += ["file_name string", "landed_at timestamp"]
    columns += [f"{name} string" for name in LINE_FIELDS[table]]
    if table == PROFILE_LINES:
        columns += [
            f"{HOLDER_BUCKET_PREFIX}{bucket} string" for bucket in HOLDER_BUCKETS
        ]
    return ", ".join(columns)
