"""Corpus operators on small built tables: exact results, and rows that are odd in every way."""

from __future__ import annotations

import hashlib
import itertools
import re
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from eventide.llm import chat, decontamination, embeddings, language, mixing, near_duplicates, quality, secrets, sharding, warc
from eventide.session import job_folder

DOCS = "doc_id bigint, text string, source string, lang string, shard int, size string, component string"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "re", "so", "ti") for b in ("ban", "del", "for", "gim", "hul", "jor", "pen")]


def passage(seed: int, n: int) -> list[str]:
    return [WORDS[i] for i in np.random.default_rng(seed).integers(0, len(WORDS), n)]


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: copies, near copies, a very long one, null, empty and blank ones, a repeated row."""
    base = passage(1, 120)
    edited = [*base[:60], "other", *base[61:]]
    texts = [" ".join(base), " ".join(base).upper(), " ".join(edited), " ".join(passage(2, 30)), None, "", " \n ", "one",
             "One", " ".join(passage(3, 40_000)), "Ünï ſecret K=1", " ".join(passage(4, 50) + base[:13]), " ".join(passage(2, 30))]
    made = [(i, t, [None, "a", "b"][i % 3], "xx", i, "x", "y") for i, t in enumerate(texts)]
    return [*made, made[3]]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def shingles(text: str | None, n: int) -> frozenset:
    words = [w for w in re.split(r"[\x20\x09-\x0D]+", (text or "").lower()) if w]
    return frozenset(tuple(words[i:i + n]) for i in range(max(len(words) - n + 1, 1 if words else 0)))


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_match_all_pairs(docs, rows, none, length):
    sets = {r[0]: shingles(r[1], length) for r in rows}
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sets, 2):
            if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    got = near_duplicates.near_duplicates(docs, length).collect()
    assert sorted(tuple(r) for r in got) == sorted((r[0], len(sets[r[0]]), group[r[0]], group[r[0]] == r[0]) for r in rows)
    assert near_duplicates.near_duplicates(none, length).count() == 0


def test_large_group_is_compared_in_blocks(spark):
    """300 texts that differ in a word each, more than one block holds, are one group."""
    base = passage(5, 100)
    made = [(i, " ".join([*base[:i % 90], f"word{i}", *base[i % 90 + 1:]])) for i in range(300)]
    got = near_duplicates.near_duplicates(spark.createDataFrame(made, "doc_id bigint, text string"), 2)
    assert [r[0] for r in got.select("component_id").distinct().collect()] == [0]


def test_chained_group_is_compared_by_band(spark, monkeypatch):
    """A long chain of made-up texts, each much like the next but under the limit: few texts share a band, and the links stay exact."""
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    words = [f"w{i}" for i in range(4300)]
    texts = [" ".join(words[i * 12:i * 12 + 100]) for i in range(280)]
    texts += [text + " more" for text in texts[::7]]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    sent = []
    monkeypatch.setattr(near_duplicates, "exact_links", lambda units, *rest, links=near_duplicates.exact_links: (
        sent.append(units.groupBy("unit").count().agg(F.max("count"), F.sum("count")).first()), links(units, *rest))[1])
    got = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs, 2).collect()}
    assert got == {**{i: i for i in range(280)}, **{280 + i: 7 * i for i in range(40)}}
    assert sent[0][0] < 20


def test_contamination_matches_search(spark, docs, rows, none):
    items = [(7, " ".join(passage(1, 120)[:20])), (10, "one"), (None, "nothing like it"), (11, None), (12, "!"), (7, "kaban kaban")]
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    words = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    lower = lambda t: words.findall(re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    windows = {(tuple(w[i:i + 13]), item) for item, t in items if (w := lower(t)) for i in range(max(len(w) - 12, 1))}
    lengths = {len(w) for w, _ in windows}
    got = {r["doc_id"]: r for r in decontamination.find_contamination(docs, benchmark).collect()}
    for doc_id, text, *_ in rows:
        own, hit, found = lower(text), set(), set()
        runs = {(i, tuple(own[i:i + n])) for n in lengths for i in range(len(own) - n + 1)}
        for window, item in windows:
            for i, run in runs:
                if run == window:
                    hit |= set(range(i, i + len(run)))
                    found.add(str(item))
        r = got[doc_id]
        assert (r["n_words"], r["n_hit"], r["items"]) == (len(own), len(hit), sorted(found - {"None"}))
    assert decontamination.find_contamination(none, benchmark).count() == 0
    assert decontamination.find_contamination(docs, benchmark.limit(0)).agg(F.sum("n_hit")).first()[0] == 0


def test_contamination_counts_nested_items_once(spark):
    """Items of 3 and 2 words inside one of 13, and one that reaches over its end."""
    text = [f"w{i}" for i in range(20)]
    items = [(1, text[:13]), (2, text[2:5]), (3, text[3:5]), (4, text[11:15])]
    benchmark = spark.createDataFrame([(i, " ".join(w)) for i, w in items], "item_id bigint, text string")
    for chosen, n_hit in ((benchmark.where("item_id < 4"), 13), (benchmark, 15), (benchmark.where("item_id IN (2, 3)"), 3)):
        found = decontamination.find_contamination(spark.createDataFrame([(1, " ".join(text))], "doc_id bigint, text string"), chosen)
        assert found.first()["n_hit"] == n_hit


def test_mix_reaches_targets(spark, docs, none):
    made = [(i, "w " * (i % 7 + 1), f"s{i % 4}" if i % 5 else None) for i in range(3000)]
    mix = mixing.mix_sources(spark.createDataFrame(made, "doc_id bigint, text string, source string")).toPandas()
    by_source = mix.groupby("source", dropna=False).agg(taken=("taken", "sum"), target=("target", "first"), size=("size", "sum"))
    assert (abs(by_source["taken"] - by_source["target"]) <= 14).all()
    assert (by_source["target"] <= 2 * by_source["size"] + 1e-6).all()
    assert by_source["target"].sum() == pytest.approx(1.5 * mix["size"].sum())
    assert sorted(mixing.mix_sources(docs).collect(), key=str) == sorted(mixing.mix_sources(docs).collect(), key=str)
    assert mixing.mix_sources(none).count() == 0


def test_shards_are_even_and_gapless(docs, rows, none):
    got = sharding.shard_documents(docs, 3).toPandas()
    assert len(got) == len(rows) and got["size"].sum() == sum(len((r[1] or "").encode()) + 8 for r in rows)
    for _, slots in got.groupby("shard")["slot"]:
        assert sorted(slots) == list(range(len(slots)))
    assert sharding.shard_documents(none, 3).count() == 0
    sizes = np.random.default_rng(0).integers(1, 1000, 500)
    sums = np.bincount(sharding.difference(sizes, 7), sizes, 7)
    assert sums.max() - sums.min() <= 2


def test_secrets_by_shape_and_by_name():
    # The credentials below are made up for the test.
    text = 'é token = "abcd1234" AKIAABCDEFGHIJKL ' + "0f" * 16 + '\nseed = "Zx81Qw90Er"\ndb_pwd = seed\npassword: short\nname = "Plain99word"'
    found = [(secrets.KINDS[k], text[a:b]) for a, b, k in secrets.secret_spans(text)]
    assert found == [("assign", 'token = "abcd1234'), ("access", "AKIAABCDEFGHIJKL"), ("hex", "0f" * 16), ("literal", "Zx81Qw90Er")]
    assert secrets.secret_spans("token: secret: abcdefghijk") == []  # the short first match uses up its text


@pytest.mark.parametrize("line", [
    'api_token: str = "{}"', 'api_token: Optional[str] = "{}"', "db_pwd: str | None = '{}'", 'def f(api_token: str="{}"):',
    'const apiToken: string = "{}";', 'private apiToken?: string | null = "{}";', 'val apiToken: String? = "{}"',
    """const API_TOKEN: &'static str = "{}";""", 'let api_token: &str = "{}";', 'var token string = "{}"', '\tapiToken string = "{}"',
    'const apiToken Credential = "{}"', 'const string apiToken = "{}";', 'String apiToken = "{}";', 'char api_token[] = "{}";',
    "DECLARE @api_token VARCHAR(50) = '{}';", 'a = token = "{}"', 'token = a = b = "{}"', 'else: db_pwd = "{}"',
    'seed: str = "{}"\ndb_pwd = seed', 'a = seed = "{}"\ndb_pwd = seed'])
def test_secrets_in_declarations(line):
    made_up = "Zx81Qw90ErTy"  # no real credential, made up for the test
    text = line.replace("{}", made_up)
    assert [text[a:b] for a, b in secrets.assigned_literals(text)] == [made_up]
    assert secrets.assigned_literals(line.replace("{}", "plain")) == []


@pytest.mark.parametrize("line, secret", [  # made up for the test
    ('db_pwd = "Tr0ub4$dorX9"', "Tr0ub4$dorX9"), ('password = "Tr0ub4$dorX9"', "Tr0ub4$dorX9"), ('password = "Tr0ub4dor$X9"', "Tr0ub4dor$X9"),
    ("DB_PASS=Tr0ub4dorX9", "Tr0ub4dorX9"), ("db_pwd = '<%{Tr0ub4}'", "<%{Tr0ub4}"), ('db_pwd = "correct%horse"', "correct%horse"),
    ("DB_PASS=84629175", "84629175"), ("DB_PASS=correcthorse", "correcthorse")])
def test_secrets_with_signs_or_of_one_sort(line, secret):
    assert secret in [line[a:b] for a, b, k in secrets.secret_spans(line) if secrets.KINDS[k] == "literal"]


@pytest.mark.parametrize("value", ['"${DB_SECRET_1}"', '"{{ vault.Db1 }}"', '"{{vault.Db1}}"', '"<your-Key-1>"', '"%(Db_secret1)s"', '"$DB2_SECRET"',
                                   "settings.database", "$this->dbPassword1", "user_password", "passphrase"])
def test_secrets_leave_templates_and_references(value):
    assert secrets.secret_spans(f"db_pwd = {value}") == []


@pytest.mark.parametrize("line", [  # made up for the test
    r'db_pwd = "{}\"x"', r'{\"db_pwd\": \"{}\"}', 'db_pwd = """{}"""', "db_pwd = `{}`", 'db_pwd = "{}" + "tail"', 'db_pwd = (\n    "{}"\n)',
    "db_pwd: |\n  {}\nnext: 1", "<db_pwd>{}</db_pwd>", 'db_pwd = os.getenv("DB_PWD", "{}")', 'seed = "{}"\ndb_pwd = f"{seed}"', 'seed = "{}"\ndb_pwd = "${seed}"'])
def test_secrets_in_every_kind_of_literal(line):
    text = line.replace("{}", "Zx81Qw90ErTy")
    (span,) = secrets.assigned_literals(text)
    assert text[slice(*span)].startswith("Zx81Qw90ErTy")


def test_secrets_leave_measures():
    assert secrets.assigned_literals("token_count = 12345678\nmax_password_length: 10000000") == []


@pytest.mark.parametrize("part", ["a = ", "a=", 'a = "', "a: b | ", "a: b<", 'token="\\"', "'''", '= """', "x: (", "<a>", "a: |\n", "=", "a ? ", "a[", ")] = ", 'f("a", '])
def test_secrets_take_time_in_proportion(part):
    start = time.process_time()
    secrets.secret_spans(part * (1_000_000 // len(part)) + "(")
    assert time.process_time() - start < 20


def test_secrets_leave_types_and_comparisons():
    # The values below are made up for the test.
    assert secrets.assigned_literals('name: str = "Zx81Qw90ErTy"\napi_token: str\n') == []
    text = "db_pwd: Zx81Qw90ErTy= next"
    assert [text[a:b] for a, b in secrets.assigned_literals(text)] == ["Zx81Qw90ErTy="]


def test_secrets_keep_every_row(docs, rows, none):
    assert secrets.find_secrets(docs).count() == len(rows) and secrets.find_secrets(none).count() == 0


def test_language_of_held_out_texts(spark, docs, rows, none):
    sounds = {"aa": ["kala", "mano", "tiki"], "bb": ["strum", "gropf", "schnu"]}
    pick = np.random.default_rng(3)
    made = [(i, " ".join(pick.choice(sounds[lang], 12)), lang) for i in range(200) for lang in [("aa", "bb")[i % 2]]]
    labelled = spark.createDataFrame(made, "doc_id bigint, text string, lang string")
    model = language.train_model(labelled.where("doc_id < 100"))
    told = language.predict_language(labelled, model).join(labelled, "doc_id").where("doc_id >= 100")
    assert told.where("lang_pred = lang").count() == 100
    odd = {r["doc_id"]: r["lang_pred"] for r in language.predict_language(docs, model).collect()}
    assert (odd[4], odd[5], odd[6]) == ("und", "und", "und") and odd[3] in sounds
    assert language.predict_language(docs, language.train_model(none)).where("lang_pred = 'und'").count() == len(rows)


def test_language_learns_from_each_text_once(spark, monkeypatch):
    made = [(" ".join(passage(0, 30)), "aa")] * 1000 + [(" ".join(passage(i, 30)), "aa") for i in range(1, 101)]
    seen = []
    monkeypatch.setattr(language, "fit", lambda rows, langs: seen.append(len(rows)))
    language.train_model(spark.createDataFrame(made, "text string, lang string"), per_language=200)
    assert seen == [101]


def test_quality_rejects_what_labels_reject(spark, docs, rows, none):
    bad = lambda i: i % 4 == 0
    made = [(i, " ".join(passage(i, 60)) + (" vilewort vilewort" if bad(i) else "")) for i in range(400)]
    labels = spark.createDataFrame([(i, not bad(i)) for i in range(0, 400, 3)], "doc_id bigint, wanted boolean")
    kept = quality.resample(spark.createDataFrame(made, "doc_id bigint, text string"), labels).where("kept").toPandas()["doc_id"]
    assert sorted(kept) == [i for i in range(400) if not bad(i)]
    assert quality.resample(docs, labels.limit(0)).where("kept").count() == len(rows)
    assert quality.resample(none, labels).count() == 0


def test_quality_keeps_all_when_no_weight_parts_the_labels(spark):
    made = spark.createDataFrame([(i, " ".join(passage(6, 60))) for i in range(40)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2 == 0) for i in range(20)], "doc_id bigint, wanted boolean")
    assert quality.resample(made, labels).where("kept").count() == 40
    weights = spark.createDataFrame([(True, -3.0), (True, 0.0), (False, 0.0), (None, -9.0)], "wanted boolean, log_weight double")
    assert quality.dividing_weight(weights) == float("-inf")


def test_embedding_links_match_all_pairs(spark):
    pick = np.random.default_rng(7)
    centres = pick.normal(size=(20, 8))
    vectors = [[float(x) for x in (centres[i % 20] + pick.normal(size=8) * 0.12).astype("float32")] for i in range(400)]
    made = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(400, vectors[0], 0), (401, vectors[0], 0), (402, None, 0), (403, [0.0] * 8, 0),
                                                           (404, vectors[0], None), (405, [float("nan")] * 8, 0), (406, [None] * 8, 0), (407, [1.0], 0)]
    unit = lambda v: np.array(v) / np.linalg.norm(v)
    good = {i: (unit(v), label) for i, v, label in made if i < 402}
    near = {i: [j for j in good if j != i and good[i][1] == good[j][1] and good[i][0] @ good[j][0] >= 0.98] for i in good}
    got = {r["vec_id"]: r for r in embeddings.link_embeddings(spark.createDataFrame(made, "vec_id bigint, embedding array<float>, label int")).collect()}
    assert {i: r["n_links"] for i, r in got.items()} == {i: len(near.get(i, [])) for i in range(408)}
    group = {i: i for i in got}
    for _ in range(20):
        group = {i: min([group[i], *(group[j] for j in near.get(i, []))]) for i in group}
    assert {i: r["component_id"] for i, r in got.items()} == group


def test_archives_round_trip(spark):
    long = "<p>" + "x" * 200
    made = [(3, "http://a/\r\nX: 1", long), (1, None, long), (5, "u", long), (2, "u", "short"), (4, "u", "short"), (6, "u", None),
            (5, "u", long), (None, "u", long + "é")]
    folder = job_folder(spark, "archives-test")
    manifest = warc.write_archives(spark.createDataFrame(made, "page_id bigint, url string, html string"), folder, shard_bytes=300, file_bytes=1)
    assert warc.read_archives(manifest, folder).select(F.spark_partition_id()).distinct().count() > 1
    got = [tuple(r) for r in warc.read_archives(manifest, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to").collect()]
    want = [(i, len((h or "").encode()), hashlib.sha256((h or "").encode()).hexdigest(), *(("revisit", 1) if h == long and i != 1 else ("response", None)))
            for i, _, h in made]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert manifest.agg(F.sum("records")).first()[0] == len(made) == manifest.count()
    again = warc.write_archives(spark.createDataFrame(made[::-1], "page_id bigint, url string, html string"), job_folder(spark, "archives-test"), 300, 1)
    assert sorted(r["sha256"] for r in again.collect()) == sorted(r["sha256"] for r in manifest.collect())


def test_chat_round_trip(spark):
    # The turns below are made up for the test.
    said = [(1, 2, "assistant", "b<||<|end|>"), (1, 1, "user", "<|start|>"), (1, 3, "assistant", None), (1, 4, None, "|x<"), (2, None, "us<|text|>er\n", "é")]
    turns = spark.createDataFrame(said, "conv_id bigint, turn bigint, role string, text string")
    out = chat.format_conversations(turns).withColumn("turns", chat.read_turns(F.col("formatted")))
    got = {r["conv_id"]: r for r in out.collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [("user", "<|start|>"), ("assistant", "b<||<|end|>"), ("assistant", ""), ("", "|x<")]
    assert [tuple(t) for t in got[2]["turns"]] == [("us<|text|>er\n", "é")]
    assert [got[1]["formatted"][a:b] for a, b in got[1]["loss_spans"]] == ["b<|||<||end|>", ""]
    assert chat.format_conversations(turns.limit(0)).count() == 0
