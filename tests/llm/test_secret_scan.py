import hashlib
import random
import re
import string

from pyspark.sql import functions as F

from marketlens.llm import jobs, secret_scan
from tests.llm.rows import documents, odd_documents

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)


def brute(text):
    text = text or ""
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32]
    return sorted(found)


def known(spans):
    return [tuple(s) for s in spans if s.kind < 3]


def test_known_forms_match_a_plain_search(spark, data_root):
    # All credentials here are made up for the test.
    texts = [
        'x😀 password = "abcdefgh1" and TOKEN:12345678',
        "token: api_key: abcdefghijk secret=short passwd='exactly8'",
        "AKIAAKIA12345678 AKIA123 xAKIAZZZZZZZZZZZZ " + "0a" * 16 + " " + "f" * 31 + "g" + "0" * 33,
        'api_key"  :  "' + "ab" * 20 + '"token==abcdefg',
        "secret=" * 50,
        "token = " + "a1" * 30_000,
    ]
    docs = documents(spark, texts)
    got = {r.doc_id: known(r.spans) for r in secret_scan.find_secrets(docs).collect()}
    assert got == {i: brute(t) for i, t in enumerate(texts)} and all(got[i] for i in range(4))
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").collect()
    rows = {r.doc_id: r for r in jobs.document_secrets(spark, f"{data_root}/sf0.01").collect()}
    assert len(rows) == len(table)
    for doc in table:
        spans = brute(doc.text)
        text = ",".join(f"{secret_scan.KINDS[k]}:{a}:{b}" for a, k, b in spans)
        row = rows[doc.doc_id]
        assert row.base_sha256 == hashlib.sha256(text.encode()).hexdigest()
        assert (row.n_assign, row.n_access, row.n_hex) == tuple(sum(s[1] == k for s in spans) for k in range(3))


def test_random_tokens_are_told_from_long_words(spark):
    # Random strings stand for credentials; the words, names and sequences are ordinary.
    rng = random.Random(8)
    alphabets = [string.ascii_letters + string.digits + "+/", string.ascii_letters + string.digits, "0123456789ABCDEF"]
    secrets = ["".join(rng.choices(alphabets[i % 3], k=rng.randint(36, 90))) for i in range(60)]
    parts = "tion er the and ing ment pre con ver able ness anti over under ly".split()
    words = ["".join(rng.choices(parts, k=12)) for _ in range(1500)]
    words += ["/".join(rng.choices(parts, k=9)) for _ in range(300)]
    words += ["get" + "".join(p.title() for p in rng.choices(parts, k=7)) + "2" for _ in range(300)]
    words += [string.ascii_letters, "-" * 60, "=" * 25, "abcdefghijklmnopqrstuvwxyz0123456789", "A" * 5000]
    found = secret_scan.find_secrets(documents(spark, [f"see {t} there" for t in secrets + words])).collect()
    hits = {r.doc_id for r in found if r.spans}
    assert all(tuple(s) == (4, 3, 4 + len((secrets + words)[r.doc_id])) for r in found for s in r.spans)
    assert len([i for i in hits if i < 60]) >= 54
    assert len([i for i in hits if i >= 60]) <= 2


def test_rare_short_keys_are_found_among_names(spark):
    # Random strings stand for credentials; names, paths, versions and dates are ordinary.
    rng = random.Random(20)
    alphabets = [string.ascii_letters + string.digits, string.ascii_letters + string.digits + "+/"]
    keys = ["".join(rng.choices(alphabets[i % 2], k=rng.randint(20, 35))) for i in range(60)]
    parts = "order file image server config user theme parser index value get is on id to log data http".split()

    def name(i):
        words = rng.choices(parts, k=rng.randint(5, 8))
        number = str(rng.choice([2, 7, 12, 64, 256, 2024]))
        camel = words[0] + "".join(w.title() for w in words[1:])
        date = f"{rng.randint(1990, 2030)}{'-/_'[i % 3]}{rng.randint(10, 12)}{'-/_'[i % 3]}{rng.randint(10, 31)}"
        forms = [camel + number, "/".join(words), f"{date}_{words[0]}_{'_'.join(words)}", "_".join(words).upper() + number]
        forms += ["-".join([*words[:2], "v" + number, *words[2:]]), f"/{date}/{words[0]}-{number}/{'-'.join(words)}"]
        return forms[i % len(forms)].ljust(20, "x")

    tokens = keys + [name(i) for i in range(5940)]
    found = secret_scan.find_secrets(documents(spark, [f"see {t} there" for t in tokens])).collect()
    hits = {r.doc_id for r in found if r.spans}
    assert len([i for i in hits if i < 60]) >= 45
    assert len([i for i in hits if i >= 60]) <= 3


def test_places_of_very_many_matches(spark):
    text = "é " + "0123456789abcdef" * 2 + " x"
    (row,) = secret_scan.find_secrets(documents(spark, [text * 3000])).collect()
    assert [tuple(s) for s in row.spans] == [(i * len(text) + 2, 2, i * len(text) + 34) for i in range(3000)]


def test_redaction(spark):
    rows = spark.createDataFrame(
        [("é token=abcdefgh1 end", [(2, 0, 17)]), ("abcdef", [(0, 0, 3), (1, 1, 4)]), ("x", [])],
        "text string, spans array<struct<start: int, kind: int, end: int>>",
    )
    got = [r[0] for r in rows.select(secret_scan.redacted(F.col("text"), F.col("spans"))).collect()]
    assert got == ["é [secret] end", "[secret]ef", "x"]


def test_odd_rows(spark):
    rows = odd_documents(spark)
    found = secret_scan.find_secrets(rows)
    assert found.count() == rows.count() and found.where(F.size("spans") != 0).isEmpty()
    assert secret_scan.find_secrets(rows.where("false")).isEmpty()


def test_runs_without_python(spark):
    plan = secret_scan.find_secrets(documents(spark, ["x"]))._jdf.queryExecution().toString()
    assert "Python" not in plan and "Arrow" not in plan
