"""Bronze OData payloads of the registry feeds.

Each payload is one API response ``{"@odata.context": ..., "value": [records]}``
stored as text with its feed name, snapshot day and fetch time.  Records are
parsed with ``from_json`` against an explicit schema: extra fields are ignored,
missing ones become NULL, and an unparsable body yields a NULL ``value``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


@dataclass(frozen=True)
class Feed:
    """An API entity set and the raw table it fills: (column, API field) in table order."""

    name: str
    table: str
    fields: tuple[tuple[str, str], ...]
    # API fields that may stand in for a mapped field, e.g. an alternative spelling.
    alternates: tuple[tuple[str, str], ...] = ()

    @property
    def api_fields(self) -> list[str]:
        return [f for _, f in self.fields]

    @property
    def columns(self) -> list[str]:
        return [c for c, _ in self.fields]


_HEAD_OFFICE_COMMON_TAIL = (
    ("email", "E_MAIL"), ("sitio_internet", "SITIO_NA_INTERNET"), ("municipio_ibge", "MUNICIPIO_IBGE"),
)
_ADDRESS_FIELDS = (
    ("endereco", "ENDERECO"), ("complemento", "COMPLEMENTO"), ("bairro", "BAIRRO"), ("cep", "CEP"),
    ("municipio", "MUNICIPIO"), ("uf", "UF"), ("ddd", "DDD"), ("telefone", "TELEFONE"),
)

# Field maps of the six feeds (raw column, API field), in raw-table column order.
FEEDS = {
    "SedesBancoComMultCE": Feed("SedesBancoComMultCE", "bancos", (
        ("cnpj", "CNPJ"), ("nome_instituicao", "NOME_INSTITUICAO"), ("segmento", "SEGMENTO"),
        *_ADDRESS_FIELDS, ("carteira_comercial", "CARTEIRA_COMERCIAL"), *_HEAD_OFFICE_COMMON_TAIL,
    )),
    "SedesCooperativas": Feed("SedesCooperativas", "cooperativas_credito", (
        ("cnpj", "CNPJ"), ("nome", "NOME"), *_ADDRESS_FIELDS,
        ("classe", "CLASSE"), ("criterio_associacao", "ASSOCIACAO"),
        ("categoria_cooperativa_singular", "CATEGCOOPSING"), ("filiacao", "FILIACAO"),
        *_HEAD_OFFICE_COMMON_TAIL,
    )),
    "SedesSociedades": Feed("SedesSociedades", "sociedades", (
        ("cnpj", "CNPJ"), ("nome_instituicao", "NOME_INSTITUICAO"), ("segmento", "SEGMENTO"),
        *_ADDRESS_FIELDS, *_HEAD_OFFICE_COMMON_TAIL,
    )),
    "SedesConsorcios": Feed("SedesConsorcios", "administradoras_consorcio", (
        ("cnpj", "CNPJ"), ("nome_instituicao", "NOME_INSTITUICAO"), *_ADDRESS_FIELDS, *_HEAD_OFFICE_COMMON_TAIL,
    )),
    "Agencias": Feed("Agencias", "agencias", (
        ("cnpj", "CnpjBase"), ("sequencial_cnpj", "CnpjSequencial"), ("digitos_verificadores_cnpj", "CnpjDv"),
        ("nome_da_instituicao", "NomeIf"), ("segmento", "Segmento"), ("cod_comp", "CodigoCompe"),
        ("nome_agencia", "NomeAgencia"), ("endereco", "Endereco"), ("numero", "Numero"),
        ("complemento", "Complemento"), ("bairro", "Bairro"), ("cep", "Cep"),
        ("cod_ibge_municipio", "MunicipioIbge"), ("municipio", "Municipio"), ("uf", "UF"),
        ("data_inicio", "DataInicio"), ("ddd", "DDD"), ("fone", "Telefone"), ("data", "Posicao"),
    )),
    "EntidadesSupervisionadas": Feed("EntidadesSupervisionadas", "info_cadastral_entidades", (
        ("data", "database"), ("codigo_cadastro_bacen", "codigoIdentificadorBacen"),
        ("codigo_sisbacen", "codigoSisbacen"), ("codigo_pais_sede", "siglaISO3digitos"),
        ("nome_pais_sede", "nomeDoPais"), ("nome_uf_sede", "nomeDaUnidadeFederativa"),
        ("codigo_municipio_sede", "codigoDoMunicipioNoIBGE"), ("nome_municipio_sede", "nomeDoMunicipio"),
        ("nome_entidade", "nomeEntidadeInteresse"),
        ("nome_entidade_nao_formatado", "nomeEntidadeInteresseNaoFormatado"),
        ("cnpj", "codigoCNPJ14"), ("cnpj_raiz", "codigoCNPJ8"),
        ("codigo_situacao", "codigoTipoSituacaoPessoaJuridica"),
        ("descricao_situacao", "descricaoTipoSituacaoPessoaJuridica"),
        ("codigo_tipo_entidade_segmento", "codigoTipoEntidadeSupervisionada"),
        ("nome_tipo_entidade", "descricaoTipoEntidadeSupervisionada"),
        ("codigo_natureza_juridica", "codigoNaturezaJuridica"),
        ("descricao_natureza_juridica", "descricaoNaturezaJuridica"),
        ("codigo_esfera_publica", "codigoEsferaPublica"), ("nome_reduzido", "nomeReduzido"),
        ("sigla_entidade", "siglaDaPessoaJuridica"), ("nome_fantasia", "nomeFantasia"),
        ("empresa_publica", "indicadorEsferaPublica"),
    ), alternates=(("database", "dataBase"),)),
}

FEED_BY_TABLE = {f.table: f for f in FEEDS.values()}

# A body is valid when it is a JSON object whose ``value`` member is an array.
_ENVELOPE = "value array<string>"
JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def record_schema(feed: Feed) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType(), True) for n in feed.api_fields])


def _records_of(body: Column, fields: list[str]) -> Column:
    schema = T.StructType([T.StructField(
        "value", T.ArrayType(T.StructType([T.StructField(n, T.StringType(), True) for n in fields])), True)])
    return F.when(is_one_value(body), F.from_json(body, schema, JSON_OPTIONS)["value"])


def is_one_value(body: Column) -> Column:
    """Whether the whole body is a single JSON value; the record parser alone ignores text after the first one."""
    return F.coalesce(F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))) == 1, F.lit(False))


def envelope(body: Column) -> Column:
    """The payload's records as raw JSON texts; NULL when the body is not a valid envelope."""
    return F.when(is_one_value(body), F.from_json(body, _ENVELOPE, JSON_OPTIONS)["value"])


def is_valid(body: Column) -> Column:
    return envelope(body).isNotNull()


def feed_records(payloads: DataFrame, feed: Feed, keep: tuple[str, ...] = ("payload_id", "snapshot_date", "fetched_at")) -> DataFrame:
    """One row per record of the feed's valid payloads, mapped to raw-table columns.

    Values are kept as sent.  ``keep`` payload columns ride along with each record.
    JSON field names match case-sensitively, so an alternative spelling that differs
    only in case is read by a second parse of the same array and picked by position.
    """
    alt = dict(feed.alternates)
    staged = payloads.where(F.col("feed") == feed.name).select(
        *keep,
        _records_of(F.col("body"), feed.api_fields).alias("_records"),
        *([_records_of(F.col("body"), list(alt.values())).alias("_alts")] if alt else []),
    ).where(F.col("_records").isNotNull())
    exploded = staged.select(*keep, *(["_alts"] if alt else []), F.posexplode("_records").alias("_i", "_r"))
    cols = []
    for column, field in feed.fields:
        value = F.col(f"_r.{field}")
        if field in alt:
            value = F.coalesce(value, F.get(F.col("_alts"), F.col("_i"))[alt[field]])
        cols.append(value.alias(column))
    return exploded.select(*keep, *cols)
