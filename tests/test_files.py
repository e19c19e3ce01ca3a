"""File framing: report splitting and footers, archive expansion by content, fixed width."""

from __future__ import annotations

import io
import tarfile
import zipfile

from pyspark.sql import functions as F

from lastro.sources import reports as R
from lastro.plans import toll

HEADER = "Title\r\nData-base: 03/2024\r\nInstituição;Código\r\n"


def _report(spark, rows):
    return spark.createDataFrame(rows, "file_path string, modified_at timestamp_ntz, content string")


def test_report_framing(spark):
    line = "BANCO X;123;;;;b1;1;2;CITY;SP;03/2024;" + ";".join(["1.234,56"] * 30) + ";extra"
    content = HEADER + line + "\r\n\r\n  " + line.replace("BANCO X", '"BANCO; Y"') + "  \r\nTCB - Tipo de Consolidado Bancário\r\nignored;1\r\n"
    files = _report(spark, [
        ("d/dados_03-2024.csv", None, content),
        ("d/dados_03-2024 (1).csv", None, content),
        ("d/leia-me.txt", None, "x"),
        ("d/dados_06-2024.csv", None, HEADER.replace("\r\n", "\n") + "SHORT;9"),
    ])
    rows = R.load_statements(files).orderBy("file_path", "line_no").collect()
    assert [(r.file_path, r.line_no) for r in rows] == [
        ("d/dados_03-2024.csv", 4), ("d/dados_03-2024.csv", 6), ("d/dados_06-2024.csv", 4)]
    assert rows[1].instituicao == "BANCO; Y"
    assert str(rows[0].rendas_operacoes_credito_a1) == "1234.56"
    assert rows[2].codigo == "9" and rows[2].rendas_operacoes_credito_a1 is None
    assert [r.file_path for r in R.misnamed_reports(files).collect()] == ["d/dados_03-2024 (1).csv"]


def _zip(members):
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)
    return buf.getvalue()


def _tgz(members):
    buf = io.BytesIO()
    with tarfile.open(fileobj=buf, mode="w:gz") as t:
        for name, text in members.items():
            data = text.encode()
            info = tarfile.TarInfo(name)
            info.size = len(data)
            t.addfile(info, io.BytesIO(data))
    return buf.getvalue()


def _members(pad=64):
    pay1 = "1".ljust(pad) + "CSH VC001"
    pay2 = "2".ljust(pad) + "TAG"
    return {
        "vehicle-data.csv": 'Rowid,Timestamp,Anonymized Vehicle number,Vehicle type,Number of axles,Vehicle code\n'
                            '1,Fri Jan 01 09:44:46 2021,100,"car, small",2,VC001\n2,Sat Jan 02 10:00:00 2021,200,Van,3,VC002\n',
        "tollplaza-data.tsv": "Rowid\tTimestamp\tAnonymized Vehicle number\tVehicle type\tNumber of axles\tTollplaza id\tTollplaza code\n"
                              "1\tx\t100\tcar\t2\t4856\tPC1\n",
        "payment-data.txt": pay1 + "\r\n" + pay2,
    }


def test_archives_by_content_and_consolidation(spark):
    archives = spark.createDataFrame(
        [("a/one.tgz", bytearray(_zip(_members()))), ("a/two.tgz", bytearray(_tgz(_members())))],
        "archive_path string, content binary")
    lines = toll.expand_archives(archives)
    assert lines.where(F.col("member") == "payment-data.txt").count() == 4
    passages = toll.consolidate(lines).orderBy("archive_path", "line_no").collect()
    assert len(passages) == 4
    first = passages[0]
    assert (first.row_id, first.vehicle_number, first.vehicle_type, first.axles, first.tollplaza_id,
            first.payment_code, first.vehicle_code) == (1, 100, "CAR, SMALL", 2, 4856, "CSH", "VC001")
    second = passages[1]
    assert second.axles is None and second.tollplaza_id is None
    assert second.payment_code == "TAG" and second.vehicle_code is None
