"""Golden vectors for street-line parsing, folding and postal codes."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lastro.plans.address import clean_head_office_addresses

# (endereco, complemento) -> (street, number, complement); None is NULL.
VECTORS = [
    (("R. DAS FLORES, 123", "SALA 4"), ("RUA DAS FLORES", 123, "SALA 4")),
    (("R DAS FLORES, 123 - FUNDOS", "SALA 4"), ("RUA DAS FLORES", 123, "FUNDOS - SALA 4")),
    (("PC DA SE, 10", ""), ("PRACA DA SE", 10, None)),
    (("PC. DA SE, 10", None), ("PC. DA SE", 10, None)),
    (("RODOVIA BR 101, KM 5", None), ("RODOVIA BR 101, KM 5", None, None)),
    (("R 7 DE SETEMBRO, 500", None), ("RUA 7 DE SETEMBRO, 500", None, None)),
    (("SBS QUADRA 1 BLOCO G", None), ("SBS QUADRA 1 BLOCO G", None, None)),
    (("SCN QUADRA 2 LOTE 15", "TORRE A"), ("SCN QUADRA 2 LOTE", 15, "TORRE A")),
    (("RUA AUGUSTA N 77", None), ("RUA AUGUSTA N", 77, None)),
    (("RUA BELA, Nº 30", None), ("RUA BELA, N", 30, None)),
    (("RUA SAN MARTIN, 80", None), ("RUA SAN MARTIN, 80", None, None)),
    (("RUA DIREITA, 100-120", None), ("RUA DIREITA, 100-120", None, None)),
    (("RUA DO COMÉRCIO, S/N", "térreo"), ("RUA DO COMERCIO, S/N", None, "TERREO")),
    (("r. das flores, 5", None), ("R. DAS FLORES", 5, None)),
    ((None, "SALA 1"), (None, None, "SALA 1")),
    (("AV. BRASIL, 10 SALA 101", "B"), ("AVENIDA BRASIL", 10, "SALA 101 - B")),
    (("SBS QUADRA 1 LOTE 1", "B"), ("SBS QUADRA 1 LOTE", 1, "B")),
    (("TV. SÃO JOSÉ 45 FUNDOS", None), ("TRAVESSA SAO JOSE", 45, "FUNDOS")),
    (("RUA BELA - 30", None), ("RUA BELA", 30, None)),
    (("AV PAULISTA, 1.374 - 16 ANDAR", ""), ("AVENIDA PAULISTA", 1374, "16 ANDAR")),
    # Decomposed accents (NFD) fold like composed ones.
    (("RUA JOSÉ 45", None), ("RUA JOSE", 45, None)),
    # A number beyond the int range gives NULL; the line still splits there.
    (("RUA X 99999999999 FUNDOS", None), ("RUA X", None, "FUNDOS")),
    # Leading number: nothing before it.
    (("123 RUA X", None), (None, 123, "RUA X")),
    (("   ", None), (None, None, None)),
]


@pytest.fixture(scope="module")
def cleaned(spark):
    rows = [
        ("t", "1234567", None, line, comp, "Sé", "01310-100", "São Paulo", "sp")
        for (line, comp), _ in VECTORS
    ]
    df = spark.createDataFrame(
        rows,
        "source string, cnpj string, data timestamp_ntz, endereco string, complemento string, "
        "bairro string, cep string, municipio string, uf string",
    ).withColumn("i", F.monotonically_increasing_id())
    out = clean_head_office_addresses(df.drop("i")).collect()
    return out


def test_vectors(cleaned):
    got = [(r.street, r.number, r.complement) for r in cleaned]
    want = [v for _, v in VECTORS]
    for (inp, w), g in zip(VECTORS, got):
        assert g == w, (inp, g, w)


def test_location_columns(cleaned):
    r = cleaned[0]
    assert r.cnpj == "01234567"
    assert r.postalcode == "01310100"
    assert r.city == "SAO PAULO"
    assert r.state == "SP"
    assert r.neighborhood == "Sé"


def test_cnpj_root_rules(spark):
    from lastro.functions.ids import cnpj_root

    vals = [("07207996000150",), ("7207996",), ("  12 ",), ("123456789",), ("",), (None,), ("12A",)]
    df = spark.createDataFrame(vals, "c string")
    got = [r[0] for r in df.select(cnpj_root(F.col("c"))).collect()]
    assert got == ["07207996", "07207996", "00000012", None, None, None, None]
