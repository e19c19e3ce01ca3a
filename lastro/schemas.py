"""Column layouts of the raw registry tables, the statement table and the warehouse."""

from __future__ import annotations

from pyspark.sql import types as T

HEAD_OFFICE_TABLES = ["bancos", "cooperativas_credito", "sociedades", "administradoras_consorcio"]
BRANCH_TABLE = "agencias"
REGISTRY_TABLE = "info_cadastral_entidades"
RAW_TABLES = [*HEAD_OFFICE_TABLES, BRANCH_TABLE, REGISTRY_TABLE]
STATEMENT_TABLE = "demonstracao_resultado"
LOAD_LOG_TABLE = "dw_load_control"

# Columns of each raw table in stored order; every column but ``data`` is text.
RAW_COLUMNS = {
    "bancos": [
        "cnpj", "nome_instituicao", "segmento", "endereco", "complemento", "bairro", "cep",
        "municipio", "uf", "ddd", "telefone", "carteira_comercial", "email", "sitio_internet",
        "municipio_ibge", "data",
    ],
    "cooperativas_credito": [
        "cnpj", "nome", "endereco", "complemento", "bairro", "cep", "municipio", "uf", "ddd",
        "telefone", "classe", "criterio_associacao", "categoria_cooperativa_singular", "filiacao",
        "email", "sitio_internet", "municipio_ibge", "data",
    ],
    "sociedades": [
        "cnpj", "nome_instituicao", "segmento", "endereco", "complemento", "bairro", "cep",
        "municipio", "uf", "ddd", "telefone", "email", "sitio_internet", "municipio_ibge", "data",
    ],
    "administradoras_consorcio": [
        "cnpj", "nome_instituicao", "endereco", "complemento", "bairro", "cep", "municipio", "uf",
        "ddd", "telefone", "email", "sitio_internet", "municipio_ibge", "data",
    ],
    "agencias": [
        "cnpj", "sequencial_cnpj", "digitos_verificadores_cnpj", "nome_da_instituicao", "segmento",
        "cod_comp", "nome_agencia", "endereco", "numero", "complemento", "bairro", "cep",
        "cod_ibge_municipio", "municipio", "uf", "data_inicio", "ddd", "fone", "data",
    ],
    "info_cadastral_entidades": [
        "data", "codigo_cadastro_bacen", "codigo_sisbacen", "codigo_pais_sede", "nome_pais_sede",
        "nome_uf_sede", "codigo_municipio_sede", "nome_municipio_sede", "nome_entidade",
        "nome_entidade_nao_formatado", "cnpj", "cnpj_raiz", "codigo_situacao", "descricao_situacao",
        "codigo_tipo_entidade_segmento", "nome_tipo_entidade", "codigo_natureza_juridica",
        "descricao_natureza_juridica", "codigo_esfera_publica", "nome_reduzido", "sigla_entidade",
        "nome_fantasia", "empresa_publica",
    ],
}

# Tables whose ``data`` column is the load timestamp; the others store a date text.
TIMESTAMPED_TABLES = set(HEAD_OFFICE_TABLES)


def raw_schema(table: str) -> T.StructType:
    """Explicit schema of a raw table."""
    fields = []
    for c in RAW_COLUMNS[table]:
        dtype = T.TimestampNTZType() if (c == "data" and table in TIMESTAMPED_TABLES) else T.StringType()
        fields.append(T.StructField(c, dtype, True))
    return T.StructType(fields)


def state_columns(table: str) -> list[str]:
    """All columns of a raw table but the date: the columns that identify a record state."""
    return [c for c in RAW_COLUMNS[table] if c != "data"]


# The 11 descriptive fields of a statement line.
STATEMENT_DESCRIPTIVE = [
    "instituicao", "codigo", "conglomerado", "codigo_conglomerado_financeiro",
    "codigo_conglomerado_prudencial", "tcb", "tc", "ti", "cidade", "uf", "data",
]

# The 30 measures of a statement line, in report order; each name ends in its statement code.
STATEMENT_MEASURES = [
    "rendas_operacoes_credito_a1",
    "rendas_operacoes_arrendamento_mercantil_a2",
    "rendas_operacoes_com_tvm_a3",
    "rendas_operacoes_instrumentos_financeiros_derivativos_a4",
    "resultado_operacoes_cambio_a5",
    "rendas_aplicacoes_compulsorias_a6",
    "receitas_intermediacao_financeira_soma_a1_a2_a3_a4_a5_a6",
    "despesas_captacao_b1",
    "despesas_obrigacoes_por_emprestimos_e_repasses_b2",
    "despesas_operacoes_arrendamento_mercantil_b3",
    "resultado_operacoes_cambio_b4",
    "resultado_de_provisao_para_creditos_dificil_liquidacao_b5",
    "despesas__intermediacao_financeira_soma_b1_b2_b3_b4_b5",
    "resultao_intermediacao_financeira_c_soma_a_b",
    "rendas_prestacao_servico_d1",
    "rendas_tarifas_bancarias_d2",
    "despesas_de_pessoal_d3",
    "despesas_administrativas_d4",
    "despesas_tributarias_d5",
    "resultado_de_participacoes_d6",
    "outras_receitas_operacionais_d7",
    "outras_receitas_operacionais_d8",
    "soma_d1_d2_d3_d4_d5_d6_d7_d8",
    "resultado_operacional_soma_c_d",
    "resultado_nao_operacional_f",
    "g",
    "imposto_renda_contribuicao_social_h",
    "participacao_lucros_i",
    "lucro_liquido_soma_g_h_i",
    "juros_capital_social_cooperativas_k",
]

STATEMENT_COLUMNS = STATEMENT_DESCRIPTIVE + STATEMENT_MEASURES

# Statement codes of the measures, in the same order.
MEASURE_CODES = [
    "a1", "a2", "a3", "a4", "a5", "a6", "a",
    "b1", "b2", "b3", "b4", "b5", "b",
    "c",
    "d1", "d2", "d3", "d4", "d5", "d6", "d7", "d8", "d",
    "c_d", "f", "g", "h", "i", "net", "k",
]
MEASURE_BY_CODE = dict(zip(MEASURE_CODES, STATEMENT_MEASURES))

# The ten measures the revenue-and-profit fact keeps: (warehouse name, statement code).
FACT_MEASURES = [
    ("credit_operations_revenue", "a1"),
    ("leasing_operations_revenue", "a2"),
    ("tvm_operations_revenue", "a3"),
    ("derivatives_operations_revenue", "a4"),
    ("foreign_exchange_operations_revenue", "a5"),
    ("compulsory_applications_revenue", "a6"),
    ("service_provision_revenue", "d1"),
    ("bank_fee_revenue", "d2"),
    ("other_operating_revenues", "d7"),
    ("net_income", "net"),
]

MEASURE_TYPE = "decimal(20,2)"

# Address dimension attributes, in tuple order.
ADDRESS_ATTRS = ["street", "number", "complement", "neighborhood", "city", "state", "postalcode"]
ADDRESS_KEY = ["cnpj", "address_type", "branch_code"]
ADDRESS_DIM_COLUMNS = [
    "cnpj", "address_type", "registration_date", "date_end", "street", "number", "complement",
    "neighborhood", "city", "state", "postalcode", "branch_code",
]

# Company dimension attributes, in tuple order, and output column order.
COMPANY_ATTRS = [
    "entity_type", "control_type", "legal_status", "registration_name", "company_name", "company_type",
]
COMPANY_DIM_COLUMNS = [
    "cnpj", "entity_type", "control_type", "legal_status", "registration_date",
    "registration_name", "company_name", "company_type", "date_end",
]

# Declared warehouse tables: name -> [(column, Spark SQL type)].
WAREHOUSE_TABLES = {
    "dim_endereco": [
        ("id", "bigint"), ("cnpj", "string"), ("address_type", "string"),
        ("registration_date", "date"), ("date_end", "date"), ("street", "string"),
        ("complement", "string"), ("number", "int"), ("neighborhood", "string"),
        ("city", "string"), ("state", "string"), ("postalcode", "string"),
        ("branch_code", "string"),
    ],
    "dim_conglomerado": [
        ("id", "bigint"), ("institution_cnpj", "string"), ("institution_name", "string"),
        ("conglomerate_cnpj", "string"), ("name", "string"),
    ],
    "fato_receita_lucro": [
        ("id", "bigint"), ("cnpj", "string"), ("address_id", "bigint"), ("company_id", "bigint"),
        ("conglomerate_id", "bigint"), ("date", "date"),
        *[(name, MEASURE_TYPE) for name, _ in FACT_MEASURES],
    ],
    "dw_load_control": [("load_date", "date"), ("table_name", "string"), ("data_type", "string")],
    "dim_empresa": [
        ("cnpj", "string"), ("entity_type", "string"), ("control_type", "string"),
        ("legal_status", "string"), ("registration_date", "date"), ("registration_name", "string"),
        ("company_name", "string"), ("company_type", "string"), ("date_end", "date"),
    ],
}
