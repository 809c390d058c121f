"""Text operators against brute force on small made-up rows: nulls, empty texts, ties, repeated rows, empty tables."""

import random
import time
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from folhacheck.llm.shared import placed
from folhacheck.llm import (components, decontamination, grading, language, lines, mixing, repeats, secrets, simhash, suffixes, tokens,
                            toxicity)

DOCS = "doc_id long, text string, source string, target string"


@pytest.fixture(scope="module")
def texts():
    """Made-up word salad with copies, near copies, a long text, null and empty ones."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(2, 7))) for _ in range(300)]
    made = [" ".join(rng.choices(words, k=rng.choice([3, 60, 200]))) for _ in range(40)]
    near = [made[i] + " " + rng.choice(words) for i in range(10)]
    passage = " ".join(rng.choices(words, k=120))
    held = [f"{rng.choice(words)} {passage}\n{rng.choice(words)}" for _ in range(6)]
    return [*made, *made[:5], *near, *held, "aa " * 3000, None, "", " \n ", None, "x"]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else f"s{i % 3}", "clash") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)


def test_simhash_groups_equal_all_pairs(docs, texts):
    fps = [simhash.fingerprint(t) % 2**64 for t in texts]
    root = list(range(len(texts)))
    for _ in root:
        root = [min(root[j] for j in range(len(root)) if (fps[i] ^ fps[j]).bit_count() <= 4) for i in range(len(root))]
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicates(docs).collect()}
    assert got == {i: (f"{fps[i]:016x}", root[i]) for i in range(len(texts))}


def test_large_bucket_keeps_groups_together():
    rng = np.random.default_rng(1)
    base = rng.integers(0, 2**64, 3, dtype=np.uint64)
    fps = np.unique(np.concatenate([b ^ (np.uint64(1) << rng.integers(0, 20, 40, dtype=np.uint64)) for b in base]))
    u, v = simhash.bucket_links(fps, np.zeros(len(fps), np.int64), 4)
    assert len(u) == len(fps) - 3 and all((int(a) ^ int(b)).bit_count() <= 20 for a, b in zip(u, v))


def test_components_of_a_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(1, 30)] + [(50, 51), (51, 50), (60, 60), (None, 1)], "u long, v long")
    got = {r.node: r.component for r in components.components(links).collect()}
    assert got == {**{i: 1 for i in range(1, 31)}, 50: 50, 51: 50}


def test_mix_meets_targets(docs, spark):
    sized = docs.select("doc_id", "source", mixing.word_count("text").alias("size"))
    rows = mixing.mix(sized, mixing.ranked_weights(docs)).collect()
    assert sorted(map(tuple, rows)) == sorted(map(tuple, mixing.mix(sized, mixing.ranked_weights(docs)).collect()))
    taken, target, size = Counter(), {}, {}
    for r in rows:
        taken[r.source] += r.size * r.times
        target[r.source], size[r.source] = r.target, r.source_size
        assert r.times <= 2
    assert len(rows) == docs.count() and sum(target.values()) == pytest.approx(1.5 * sum(size.values()))
    for s in target:
        largest = max(r.size for r in rows if r.source == s)
        assert target[s] <= 2 * size[s] + 1e-6 and abs(taken[s] - target[s]) <= largest / 2 + 1
    mixed = mixing.repeated(docs, mixing.ranked_weights(docs), mixing.word_count("text"))
    assert mixed.columns == docs.columns
    assert Counter(r.doc_id for r in mixed.collect()) == +Counter({r.doc_id: r.times for r in rows})


def test_mix_draws_documents_without_an_id_one_by_one(spark):
    rows = [(None, f"word {'more ' * (i % 5)}", "a", "") for i in range(60)] + [(7, "one and the same", "b", "")] * 60 + [(i, "x y z", "c", "") for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    weights = spark.createDataFrame([("a", 1.0), ("b", 2.0), ("c", 9.0)], "source string, weight double")
    sized = docs.select("*", mixing.word_count("text").alias("size"))
    mixed = mixing.mix(sized, weights, share=0.5, text="text").collect()
    target = {r.source: r.target for r in mixed}
    again = mixing.repeated(docs, weights, mixing.word_count("text"), share=0.5).collect()
    for s in "abc":
        for taken in (sum(r.size * r.times for r in mixed if r.source == s), sum(len(r.text.split()) for r in again if r.source == s)):
            assert abs(taken - target[s]) <= 3, s


def test_cleaning_follows_the_verdicts(docs):
    limits = {"min_docs": 2, "max_share": 0.0}
    verdict = {r.doc_id: r for r in lines.judge(docs, **limits).collect()}
    cleaned = lines.clean(docs, **limits)
    kept = {r.doc_id: r.text for r in cleaned.collect()}
    assert cleaned.columns == docs.columns and set(kept) == {i for i, r in verdict.items() if r.kept}
    assert all(lines.line_hash(x.encode()) not in verdict[i].removed for i, t in kept.items() for x in t.split("\n"))


def test_rows_have_a_key_of_their_own(spark):
    df = spark.createDataFrame([(1, "a")] * 3 + [(None, None)], "doc_id long, text string")
    rows = placed(df)
    assert rows.select("row").distinct().count() == 4 and rows.select("doc.*").columns == df.columns
    assert rows.join(rows.select("row"), "row", "left_anti").count() == 0


def test_contained_items_equal_brute_force(spark, docs, texts):
    def shingles(t, k=None):
        w = "".join(c if c.isalnum() else " " for c in (t or "").lower()).split()
        k = k or min(5, len(w))
        return {tuple(w[i:i + k]) for i in range(len(w) - k + 1)} if w else set(), k

    items = [(0, " ".join(texts[1].split()[:40]) if texts[1] else "x"), (1, texts[45][:200].upper() + " zz"), (2, "x"), (3, None), (4, "")]
    want = set()
    for i, item in items:
        own, k = shingles(item)
        for d, t in enumerate(texts):
            if own and len(own & shingles(t, k)[0]) >= 0.8 * len(own) - 1e-9:
                want.add((d, i))
    found = decontamination.contained_items(docs, spark.createDataFrame(items, "item_id int, text string"))
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want and want
    assert decontamination.contained_items(docs, spark.createDataFrame([], "item_id int, text string")).count() == 0


def test_decontamination_keeps_clean_documents_without_an_id(spark, tmp_path):
    item = "one two three four five six seven"
    spark.createDataFrame([(1, item)], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rows = [(None, f"so {item} eight"), (None, "clean"), (None, None), (4, f"{item} nine"), (4, "clean too")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.decontaminate(spark, docs, str(tmp_path)).collect()
    assert Counter(map(tuple, kept)) == Counter([rows[1], rows[2], rows[4]])


def test_repeats_equal_brute_force(docs, texts):
    data = [(t or "").encode() for t in texts]
    counts = Counter(x[i:i + 100] for x in data for i in range(len(x) - 99))
    got = {r.doc_id: repeats.merged(r.spans) for r in repeats.find_repeats(docs, length=100).collect()}
    for i, x in enumerate(data):
        spans = [{"start": k, "end": k + 100} for k in range(len(x) - 99) if counts[x[k:k + 100]] > 1]
        assert got[i] == repeats.merged(spans), i


def test_suffix_array_and_prefixes():
    rng = random.Random(5)
    for _ in range(100):
        text = np.array([rng.randint(1, rng.choice([1, 2, 4])) for _ in range(rng.randint(0, 50))] + [0], np.uint16)
        order = sorted(range(len(text)), key=lambda i: text[i:].tolist())
        assert suffixes.suffix_array(text).tolist() == order


def test_shared_lines_are_removed_but_not_copies(spark):
    # Made-up host: 60 pages under one banner, 40 copies of one page, and a page that is mostly banner.
    page = lambda i, n: "\n".join(" ".join(f"w{i}x{j}y{k}" for k in range(10)) for j in range(n)).translate(str.maketrans("0123456789", "abcdefghij"))
    banner = "Accept our 12 cookies now"
    rows = [(i, f"{banner}\n{page(i, 6 + i)}", "h", "") for i in range(60)] + [(100 + i, page(1000, 8), "h", "") for i in range(40)]
    rows += [(200, "\n".join([banner] * 12), "h", ""), (201, None, None, "")]
    docs = spark.createDataFrame(rows, DOCS)
    got = {r.doc_id: r for r in lines.judge(docs).collect()}
    assert all(got[i].kept and got[i].removed_words == 5 for i in range(60)) and all(got[100 + i].kept for i in range(40))
    assert not got[200].kept and not got[201].kept and got[200].n_dup_lines == 11
    cleaned = {r.doc_id: r.text for r in lines.clean(docs).collect()}
    assert len(cleaned) == 100 and cleaned[3] == page(3, 9) and cleaned[100] == page(1000, 8)


def test_shared_lines_of_equally_long_pages_are_removed(spark):
    # Made-up host: every page has the same numbers of words and lines.
    word = lambda i, k: "".join("abcdefghij"[int(c)] for c in f"{i}{k:02}")
    rows = [(i, "Accept our cookies now\n" + " ".join(word(i, k) for k in range(60)), "h", "") for i in range(100, 140)]
    docs = spark.createDataFrame(rows, DOCS)
    assert all(r.kept and r.removed_words == 4 for r in lines.judge(docs).collect())
    assert {r.text for r in lines.clean(docs).collect()} == {t.split("\n")[1] for _, t, _, _ in rows}


def test_lines_of_near_copies_stay(spark):
    # Made-up host: 60 versions of one page of two lines, each with another word changed.
    words = ["".join(random.Random(k).choices("abcdefgh", k=6)) for k in range(200)]
    rows = [(i, " ".join(words[:100]) + "\n" + " ".join([*words[100:100 + i], "changed", *words[101 + i:]]), "h", "") for i in range(60)]
    docs = spark.createDataFrame(rows, DOCS)
    assert all(r.kept and r.removed_words == 0 for r in lines.judge(docs).collect())


def test_secret_spans():
    # Every credential here is made up for the test.
    key, blob = "AKIA" + "Q7" * 8, "q9Zt4Lw8Xv2Kp6Rm1Bn5Yc3Hd7"
    text = f'é password: "hunter2hunter2" {key} {"0f" * 20} {blob} 123e4567-e89b-12d3-a456-426614174000 token=short'
    spans = secrets.secret_spans(text)
    assert [(k, text[a:b]) for k, a, b in spans] == [
        ("assign", 'password: "hunter2hunter2'), ("access", key), ("hex", "0f" * 20), ("entropy", blob)]
    assert secrets.secret_spans(None) == [] and secrets.redact_text("") == ""
    assert secrets.redact_text(text).count("[secret]") == 4


def test_secrets_joined_to_names_are_found_whole():
    # Every credential here is made up for the test.
    key, blob = "9F86D081884C7D659A2F", "q9Zt/4Lw8Xv2+Kp6Rm1Bn5Yc3Hd7"
    for text, secret in [(f"KEY={key}", key), (f"id/{key.lower()}", key.lower()), (f"signing_key={key}B07E", key + "B07E"),
                         (f"example/{key}", key), (f"my-example={blob}", blob)]:
        assert any(a <= text.index(secret) and b == len(text) for _, a, b in secrets.secret_spans(text)), text
    assert secrets.secret_spans("bPxRfiCY/K7MDENG/wJalrXUtnFEMIEXAMPLEKEY id/example-of-a-long-path") == []


def test_fuzzy_lexicon_finds_one_edit():
    fuzzy = toxicity.FuzzyLexicon({"grumble": 2.0, "oaf": 1.0}, {"crumble"})
    assert [fuzzy.find(w) for w in ("grumble", "grmble", "grumbble", "grumbla", "oaf", "oat", "crumble", "other")] == [
        ("grumble", 0), ("grumble", 1), ("grumble", 1), ("grumble", 1), ("oaf", 0), None, None, None]
    assert fuzzy.features("he said grumble")[1] > 0 and fuzzy.features(None) == [0.0] * 4


def test_learned_models_on_made_up_labels(spark):
    rng = random.Random(2)
    say = lambda letters: " ".join("".join(rng.choices(letters, k=6)) for _ in range(60))
    rows = [(i, say("abcde") if i % 2 else say("vwxyz"), "ab" if i % 2 else "vz") for i in range(200)]
    docs = spark.createDataFrame([*rows, (900, None, "ab"), (901, "12 34", None)], "doc_id long, text string, lang string")
    filters = language.learn(docs)
    assert all(filters.guess(t)[0] == lang for _, t, lang in rows) and filters.guess("12")[0] == filters.guess(None)[0] == "und"
    grades = spark.createDataFrame([(i, i % 2 * 2) for i in range(200)] + [(900, None)], "doc_id long, grade int")
    model = grading.learn(docs, grades, n_grades=3)
    assert np.mean([(model.tails(t).sum() > 1) == (i % 2 == 1) for i, t, _ in rows]) > 0.95
    assert all(model.tails(t)[0] >= model.tails(t)[1] for _, t, _ in [*rows[:5], (0, None, "")])
    labels = spark.createDataFrame([(i, int(i % 10 == 0)) for i in range(200)], "doc_id long, toxic int")
    marked = docs.selectExpr("doc_id", "if(doc_id < 200 and doc_id % 10 = 0, concat(text, ' grumbler'), text) text")
    toxic = toxicity.learn(marked, labels)
    assert toxic.score(["you grumbler", "hello", None]).round().tolist() == [1, 0, 0]


@pytest.mark.parametrize("block", [1, 3, 1000])
def test_token_files_round_trip(spark, tmp_path, block):
    files = {"a.bin": [[1, 2], [], [3] * 7, [4]], "b.bin": [[5]], "c.bin": []}
    for name, held in files.items():
        (tmp_path / name).write_bytes(b"".join(np.array([*d, 9], "<u2").tobytes() for d in held) + (b"\x01\x00" if name == "b.bin" else b""))
    got = defaultdict(dict)
    for r in tokens.document_lengths(spark, str(tmp_path), 9, block_tokens=block).collect():
        got[r.file.rsplit("/", 1)[1]][r.position] = r.n_tokens
    assert got == {"a.bin": {0: 2, 1: 0, 2: 7, 3: 1}, "b.bin": {0: 1, 1: 1}}


def test_long_notices_on_different_pages_are_removed(spark):
    # Made-up hosts: 60 different pages of 60 words each under one notice of 80 words, in one line or in four.
    word = lambda rng: "".join(rng.choices("abcdefghij", k=7))
    rows, notices = [], {}
    for host in range(20):
        rng = random.Random(host)
        notice = [word(rng) for _ in range(80)]
        cut = 80 if host % 2 else 20
        notices[f"h{host}"] = [" ".join(notice[i:i + cut]) for i in range(0, 80, cut)]
        rows += [(host * 100 + i, "\n".join([*notices[f"h{host}"], *(" ".join(word(rng) for _ in range(20)) for _ in range(3))]), f"h{host}", "") for i in range(60)]
    got = lines.judge(spark.createDataFrame(rows, DOCS), depleted=0.8).collect()
    assert all(r.removed_words == 80 for r in got)
    # Near copies of a page of many lines, each with another line changed.
    page = [" ".join(word(random.Random(i)) for _ in range(1)) + " " + " ".join("".join(random.Random((i, k).__hash__()).choices("klmnop", k=6)) for k in range(12)) for i in range(12)]
    near = [(i, "\n".join([*page[:i % 12], f"changed {word(random.Random(i))} " + page[i % 12], *page[i % 12 + 1:]]), "h", "") for i in range(60)]
    assert all(r.removed_words == 0 for r in lines.judge(spark.createDataFrame(near, DOCS)).collect())


def test_tables_without_documents(spark, tmp_path):
    none = spark.createDataFrame([], "doc_id long, text string, lang string, source string, grade int")
    assert language.learn(none).guess("some text") == ("und", 0.0)
    assert grading.learn(none, none, n_grades=4).tails("some text").round(9).tolist() == [0.75, 0.5, 0.25]
    rated = spark.createDataFrame([(1, "good words", 1), (2, None, 1), (3, "", 0), (4, "bad 123", 0)], "doc_id long, text string, grade int")
    assert 0 < grading.learn(rated, rated, n_grades=2).tails(None)[0] < 1
    none.select(F.col("doc_id").alias("item_id"), "text").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES:
        kept = stage(spark, none, str(tmp_path))
        assert kept.collect() == [] and kept.columns == none.columns


def test_more_than_sixty_four_languages():
    # Made-up languages with letters of their own.
    grams = lambda i: np.concatenate(list(language.word_grams(" ".join(chr(0x4E00 + 40 * i + k % 37) * 2 + chr(0x4E00 + 40 * i + k % 23) for k in range(60)))))
    filters = language.LanguageFilters.build({f"l{i}": grams(i) for i in range(130)})
    for i in (0, 63, 64, 129):
        assert filters.guess(" ".join(chr(0x4E00 + 40 * i + k % 37) * 2 + chr(0x4E00 + 40 * i + k % 23) for k in range(30)))[0] == f"l{i}"


def test_long_texts_full_of_keys_and_quotes(spark):
    # Made-up hashes and a made-up benchmark item.
    rng = random.Random(6)
    keys = "\n".join("".join(rng.choices("0123456789abcdef", k=40)) for _ in range(40_000))
    began = time.monotonic()
    assert len(secrets.secret_spans(keys)) == 40_000
    assert time.monotonic() - began < 60
    item = " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40))
    docs = spark.createDataFrame([(1, f"{item} and then ".replace(" and ", f" {rng.random()} ") * 4000), (2, "clean")], "doc_id long, text string")
    found = decontamination.contained_items(docs, spark.createDataFrame([(5, item)], "item_id int, text string")).collect()
    assert [(r.doc_id, r.item_id, r.containment) for r in found] == [(1, 5, 1.0)] and time.monotonic() - began < 120


def test_stages_keep_columns_with_clashing_names(spark, tmp_path):
    names = ["row", "doc", "size", "times", "key", "of", "placed", "common", "host"]
    spark.createDataFrame([(1, "one two three four five six seven")], "item_id int, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    rng = random.Random(1)
    texts = [" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(30)]
    docs = spark.createDataFrame([(i, t, "s", *map(str, range(len(names)))) for i, t in enumerate(texts)], ["doc_id", "text", "source", *names])
    for name, stage in corpus_pipeline.STAGES:
        kept = stage(spark, docs, str(tmp_path))
        assert kept.columns == docs.columns, name
        assert {tuple(r)[3:] for r in kept.collect()} == {tuple(map(str, range(len(names))))}, name
