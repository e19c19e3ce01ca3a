"""Spark address cleaning and dimensions against the plain-Python versions, on whole tables."""

from __future__ import annotations

import os

import pytest

from lastro.plans import address
from lastro.sources.tables import read_table

from . import brute

FOLDERS = ["sf0.01", "odd"]


def _folder(name):
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def _head_rows(spark, folder):
    return address.head_office_rows(spark, folder).collect()


@pytest.mark.parametrize("name", FOLDERS)
def test_address_clean_matches_brute_force(spark, name):
    folder = _folder(name)
    raw_rows = _head_rows(spark, folder)
    want = []
    for r in raw_rows:
        street, number, complement, _ = brute.clean_address(r.endereco, r.complemento)
        postal = r.cep.replace("-", "") if r.cep is not None else None
        want.append((r.source, brute.cnpj_root(r.cnpj), r.data, street, number, complement, r.bairro,
                     brute.fold_upper(r.municipio), brute.fold_upper(r.uf), postal or None))
    got = [tuple(r) for r in address.address_clean(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("name", FOLDERS)
def test_rule_counts_match_brute_force(spark, name):
    folder = _folder(name)
    counts = {}
    for r in _head_rows(spark, folder):
        _, number, _, rule = brute.clean_address(r.endereco, r.complemento)
        n, w = counts.get((r.source, rule), (0, 0))
        counts[(r.source, rule)] = (n + 1, w + (number is not None))
    got = {(r.source, r.rule): (r.n_rows, r.n_with_number) for r in address.house_number_rule_counts(spark, folder).collect()}
    assert got == counts


def _attrs(street, number, complement, bairro, municipio, uf, cep):
    postal = cep.replace("-", "") if cep is not None else None
    return (street, number, complement, bairro, brute.fold_upper(municipio), brute.fold_upper(uf), postal or None)


@pytest.mark.parametrize("name", FOLDERS)
def test_dimension_with_branches_matches_brute_force(spark, name):
    folder = _folder(name)
    obs = []
    for r in _head_rows(spark, folder):
        root = brute.cnpj_root(r.cnpj)
        if root is None:
            continue
        street, number, complement, _ = brute.clean_address(r.endereco, r.complemento)
        obs.append(((root, "SEDE", None), r.data.date(), r.data,
                    _attrs(street, number, complement, r.bairro, r.municipio, r.uf, r.cep)))
    import datetime as dt

    for r in read_table(spark, folder, "agencias").collect():
        root = brute.cnpj_root(r.cnpj)
        if root is None:
            continue
        try:
            day = dt.date.fromisoformat(r.data) if r.data and len(r.data) == 10 and r.data[4] == "-" else None
        except ValueError:
            day = None
        street, number, complement, _ = brute.clean_address(r.endereco, r.complemento)
        own = r.numero.strip(" ") if r.numero is not None else None
        if own and own.isascii() and own.isdigit() and int(own) <= brute.INT_MAX:
            number = int(own)
        code = r.cod_comp.strip(" ") if r.cod_comp is not None else None
        obs.append(((root, "AGENCIA", code or None), day, None,
                    _attrs(street, number, complement, r.bairro, r.municipio, r.uf, r.cep)))
    want = sorted(((k[0], k[1], start, end, *a, k[2]) for k, start, end, a in brute.versions(obs)), key=repr)
    got = sorted((tuple(r) for r in address.dim_address_with_branches(spark, folder).collect()), key=repr)
    assert got == want


def _company_obs(rows):
    obs = []
    for r in rows:
        day = brute.iso_day(r.data)
        cnpj = brute.head_office_cnpj(r.cnpj_raiz)
        if day is None or cnpj is None:
            continue
        control = "EMPRESA PUBLICA" if (r.empresa_publica or "").strip(" ") == "1" else "EMPRESA PRIVADA"
        attrs = (brute.normalize(r.nome_tipo_entidade), control, brute.normalize(r.descricao_situacao),
                 brute.normalize(r.nome_entidade), brute.normalize(r.nome_fantasia),
                 brute.normalize(r.descricao_natureza_juridica))
        obs.append((cnpj, day, None, attrs))
    return obs


@pytest.mark.parametrize("name", FOLDERS)
def test_dim_company_matches_brute_force(spark, name):
    from lastro.plans import company

    folder = _folder(name)
    rows = read_table(spark, folder, "info_cadastral_entidades").collect()
    want = sorted(((cnpj, a[0], a[1], a[2], start, a[3], a[4], a[5], end)
                   for cnpj, start, end, a in brute.versions(_company_obs(rows))), key=repr)
    got = sorted((tuple(r) for r in company.dim_company(spark, folder).collect()), key=repr)
    assert got == want


@pytest.mark.parametrize("name", FOLDERS)
def test_registry_cnpj_mismatch_matches_brute_force(spark, name):
    from lastro.plans import company

    folder = _folder(name)
    want = []
    for r in read_table(spark, folder, "info_cadastral_entidades").collect():
        expected = brute.head_office_cnpj(r.cnpj_raiz)
        if expected is not None and r.cnpj is not None and r.cnpj.strip(" ") != expected:
            want.append((r.data, r.cnpj_raiz, r.cnpj, expected))
    got = [tuple(r) for r in company.registry_cnpj_mismatch(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("name", FOLDERS)
def test_branch_check_digits_match_brute_force(spark, name):
    from lastro.plans import raw

    folder = _folder(name)
    counts = {}
    for r in read_table(spark, folder, "agencias").collect():
        root = (r.cnpj or "").strip(" ")
        seq = (r.sequencial_cnpj or "").strip(" ")
        if not (root.isascii() and root.isdigit() and 1 <= len(root) <= 8 and seq.isascii() and seq.isdigit() and 1 <= len(seq) <= 4):
            continue
        root, seq = root.zfill(8), seq.zfill(4)
        base = root + seq
        for weights in ((5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2), (6, 5, 4, 3, 2, 9, 8, 7, 6, 5, 4, 3, 2)):
            rest = sum(int(d) * w for d, w in zip(base, weights)) % 11
            base += "0" if rest < 2 else str(11 - rest)
        expected = base[12:]
        stored = r.digitos_verificadores_cnpj.strip(" ") if r.digitos_verificadores_cnpj is not None else None
        if stored != expected:
            key = (root, seq, stored, expected)
            counts[key] = counts.get(key, 0) + 1
    got = {(r.root, r.sequencial, r.stored_digits, r.expected): r.n_rows
           for r in raw.branch_check_digit_errors(spark, folder).collect()}
    assert got == counts


@pytest.mark.parametrize("name", FOLDERS)
def test_statement_load_matches_python_csv(spark, name):
    from lastro.plans import reports

    folder = _folder(name)
    want = []
    for r in read_table(spark, folder, "report_files").collect():
        want.extend(brute.report_rows(r.file_path, r.content))
    got = [tuple(r) for r in reports.statement_load(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("name", FOLDERS)
def test_bank_ingest_matches_python_json(spark, name):
    import json

    from lastro.plans import ingest
    from lastro.schemas import RAW_COLUMNS
    from lastro.sources.feeds import FEEDS

    folder = _folder(name)
    feed = FEEDS["SedesBancoComMultCE"]
    first = {}
    for p in read_table(spark, folder, "feed_payloads").where("feed = 'SedesBancoComMultCE'").collect():
        try:
            body = json.loads(p.body)
        except ValueError:
            continue
        if not isinstance(body, dict) or not isinstance(body.get("value"), list):
            continue
        for rec in body["value"]:
            state = tuple(None if rec.get(f) is None else str(rec.get(f)) for f in feed.api_fields)
            if state not in first or p.fetched_at < first[state]:
                first[state] = p.fetched_at
    stored = {tuple(r)[:-1] for r in read_table(spark, folder, "bancos").select(*RAW_COLUMNS["bancos"]).collect()}
    want = sorted(((*s, t) for s, t in first.items() if s not in stored), key=repr)
    got = sorted((tuple(r) for r in ingest.ingest_bancos(spark, folder).collect()), key=repr)
    assert got == want


def _toll_passages(path, content):
    import csv
    import io
    import tarfile
    import zipfile

    members = {}
    if content[:2] == b"PK":
        with zipfile.ZipFile(io.BytesIO(content)) as z:
            for n in z.namelist():
                members[n.rsplit("/", 1)[-1]] = z.read(n).decode()
    else:
        with tarfile.open(fileobj=io.BytesIO(content), mode="r:gz") as t:
            for m in t.getmembers():
                if m.isfile():
                    members[m.name.rsplit("/", 1)[-1]] = t.extractfile(m).read().decode()

    def lines(text):
        parts = text.split("\n")
        if parts and parts[-1] == "":
            parts.pop()
        return [p[:-1] if p.endswith("\r") else p for p in parts]

    def as_int(v):
        try:
            return int(v.strip(" "))
        except (ValueError, AttributeError):
            return None

    rows = {}
    vl = lines(members.get("vehicle-data.csv", ""))
    if vl:
        header = next(csv.reader([vl[0]]))
        for i, ln in enumerate(vl[1:], start=1):
            f = dict(zip(header, next(csv.reader([ln]))))
            rows.setdefault(i, {}).update(row_id=as_int(f.get("Rowid")), passage_time=f.get("Timestamp"),
                                          vehicle_number=as_int(f.get("Anonymized Vehicle number")),
                                          vehicle_type=(f.get("Vehicle type") or None) and f["Vehicle type"].upper())
    tl = lines(members.get("tollplaza-data.tsv", ""))
    if tl:
        header = [h.strip(" ") for h in tl[0].split("\t")]
        for i, ln in enumerate(tl[1:], start=1):
            f = dict(zip(header, ln.split("\t")))
            rows.setdefault(i, {}).update(axles=as_int(f.get("Number of axles")), tollplaza_id=as_int(f.get("Tollplaza id")),
                                          tollplaza_code=f.get("Tollplaza code"))
    for i, ln in enumerate(lines(members.get("payment-data.txt", "")), start=1):
        rows.setdefault(i, {}).update(payment_code=ln[64:67].strip(" ") or None, vehicle_code=ln[68:73].strip(" ") or None)
    cols = ["row_id", "passage_time", "vehicle_number", "vehicle_type", "axles", "tollplaza_id", "tollplaza_code",
            "payment_code", "vehicle_code"]
    return [(path, i, *[r.get(c) for c in cols]) for i, r in rows.items()]


@pytest.mark.parametrize("name", FOLDERS)
def test_toll_consolidate_matches_python_archives(spark, name):
    from lastro.plans import toll

    folder = _folder(name)
    want = []
    for r in read_table(spark, folder, "toll_archives").collect():
        want.extend(_toll_passages(r.archive_path, bytes(r.content)))
    got = [tuple(r) for r in toll.toll_consolidate(spark, folder).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_surrogate_ids_match_hashlib(spark, sf001):
    import hashlib

    for r in address.address_surrogate_keys(spark, sf001).collect():
        text = "|".join([r.cnpj, r.address_type, r.branch_code or "", r.registration_date.isoformat()])
        assert r.id == int(hashlib.md5(text.encode()).hexdigest()[:15], 16)


def _valid_records(body):
    import json

    try:
        parsed = json.loads(body)
    except ValueError:
        return None
    if not isinstance(parsed, dict) or not isinstance(parsed.get("value"), list):
        return None
    return parsed["value"]


@pytest.mark.parametrize("feed_name", ["SedesCooperativas", "SedesSociedades", "SedesConsorcios", "Agencias",
                                       "EntidadesSupervisionadas"])
def test_feed_ingest_matches_python_json(spark, sf001, feed_name):
    from lastro.plans import ingest
    from lastro.schemas import RAW_COLUMNS, state_columns
    from lastro.sources.feeds import FEEDS

    feed = FEEDS[feed_name]
    alt = dict(feed.alternates)
    cols = RAW_COLUMNS[feed.table]
    states = state_columns(feed.table)
    first = {}
    for p in read_table(spark, sf001, "feed_payloads").where(f"feed = '{feed_name}'").collect():
        recs = _valid_records(p.body)
        if recs is None:
            continue
        for rec in recs:
            row = {}
            for column, field in feed.fields:
                v = rec.get(field)
                if v is None and field in alt:
                    v = rec.get(alt[field])
                row[column] = None if v is None else str(v)
            key = tuple(row[c] for c in states)
            stamp = row["data"] if "data" in feed.columns else p.fetched_at
            if key not in first:
                first[key] = stamp
            elif stamp is not None and (first[key] is None or stamp < first[key]):
                first[key] = stamp
    stored = {tuple(r) for r in read_table(spark, sf001, feed.table).select(*states).collect()}
    want = sorted((tuple(dict(zip(states, k), data=t)[c] for c in cols) for k, t in first.items() if k not in stored),
                  key=repr)
    got = sorted((tuple(r) for r in ingest.new_states(ingest.payloads(spark, sf001),
                                                      read_table(spark, sf001, feed.table), feed.table).collect()), key=repr)
    assert got == want


def test_payload_validation_matches_python_json(spark, sf001):
    from lastro.plans import ingest
    from lastro.sources.feeds import FEEDS

    want = []
    for p in read_table(spark, sf001, "feed_payloads").collect():
        recs = _valid_records(p.body)
        if recs is None:
            want.append((p.payload_id, p.feed, p.snapshot_date, False, None, None, None))
            continue
        feed = FEEDS[p.feed]
        expected = set(feed.api_fields)
        renames = {a: m for m, a in feed.alternates}
        keys = [{renames.get(k, k) for k in r} for r in recs]
        want.append((p.payload_id, p.feed, p.snapshot_date, True, len(recs),
                     sum(1 for k in keys if expected - k), sum(1 for k in keys if k - expected)))
    got = [tuple(r) for r in ingest.payload_validation(spark, sf001).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)
