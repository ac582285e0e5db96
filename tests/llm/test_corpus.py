"""The corpus operations against plain Python on small made-up rows, odd ones included."""

import random
import re
import zlib
from itertools import combinations

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from bankpulse.llm import components, decontamination, language, language_model, mixing, near_duplicates, quality, secrets, surrogates, token_counts, url_filters
from bankpulse.llm.frames import sample_of_each
from bankpulse.llm.words import hash_words

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = "the river house garden winter letter morning bridge window market summer stone paper silver forest road".split()


def made_up_text(seed: int, words: int) -> str:
    pick = random.Random(seed)
    return " ".join(pick.choice(WORDS) + str(pick.randrange(9)) for _ in range(words))


@pytest.fixture(scope="module")
def docs(spark):
    base = made_up_text(1, 120)
    near = base.replace(base.split()[60], "changed", 1)
    rows = [
        (1, base, "en", "a", 1), (2, near, "en", "a", 1), (3, base.upper(), "en", "b", 1), (4, made_up_text(2, 80), "en", "b", 1),
        (5, None, None, None, None), (6, "", "en", "a", 0), (7, "?!", None, "c", 2), (8, "two words", "en", "c", 9), (8, "two words", "en", "c", 9),
        (9, made_up_text(3, 40) + "\n" + made_up_text(4, 5000), "en", "a", 1), (None, "no id here", "en", None, 3),
    ]
    return spark.createDataFrame(rows, DOCS)


def test_word_hashes_follow_the_definition_of_a_word():
    texts = ["Ab  ab\tAB\x0bab\n", None, "", "x" * 300_000 + " y", "été\u00a0b été\u00a0b"]
    hashes, begins = hash_words(pa.array(texts))
    assert [b - a for a, b in zip(begins[:-1], begins[1:], strict=True)] == [4, 0, 0, 2, 2]
    assert len(set(hashes[:4])) == 1 and hashes[-1] == hashes[-2]


def test_near_duplicates_match_all_pairs(spark):
    base = made_up_text(5, 60).split()
    texts = []
    for k in range(60):  # made-up copies with up to five changed words
        words, pick = list(base if k % 2 else made_up_text(k, 50).split()), random.Random(k)
        for _ in range(k % 6):
            words[pick.randrange(len(words))] = f"new{pick.randrange(4)}"
        texts.append(" ".join(words))
    texts += ["one two", "one  two", None, ""]
    shingles = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := (t or "").split()) else set() for t in texts]
    reach = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if shingles[a] and 100 * len(shingles[a] & shingles[b]) >= 85 * len(shingles[a] | shingles[b]):
            reach = [reach[a] if r == reach[b] else r for r in reach]
    want = {k: min(i for i, r in enumerate(reach) if r == reach[k]) for k in range(len(texts))}
    rows = near_duplicates.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["component_id"] for r in rows} == want
    assert {r["doc_id"]: r["n_shingles"] for r in rows} == {k: len(s) for k, s in enumerate(shingles)}


def test_two_light_copies_among_many_heavily_edited_ones_are_linked(spark):
    base, pick = made_up_text(6, 150).split(), random.Random(6)

    def edited(k: int, places: list[int]) -> str:  # made-up copies
        return " ".join(f"new{k}x{i}" if i in places else word for i, word in enumerate(base))

    texts = [edited(0, [40]), edited(1, [110])] + [edited(k, pick.sample(range(5, 145, 7), 5)) for k in range(2, 1500)]
    rows = near_duplicates.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).where("doc_id != component_id").collect()
    assert [(r["doc_id"], r["component_id"]) for r in rows] == [(1, 0)]


def test_a_node_is_compared_with_one_hub_a_round(spark):
    columns = "list long, node long, component long, n_shingles long, low long, high long"
    rows = [(k, node, node, 50, 7, 7) for k in range(6) for node in range(40)]
    postings = spark.createDataFrame(rows, columns)
    for round_no in range(3):
        pairs = near_duplicates._meetings(postings, round_no)
        assert 0 < pairs.count() <= 40 and pairs.where("a >= b OR x = y").isEmpty()


def test_rounds_of_joins_keep_the_true_size(spark, monkeypatch):
    sizes, real = [], near_duplicates.saved

    def watched(df):
        out = real(df)
        sizes.append(out._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
        return out

    monkeypatch.setattr(near_duplicates, "saved", watched)
    texts = [made_up_text(k // 4, 60) + f" end{k}" for k in range(24)]
    near_duplicates.link_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).count()
    assert len(sizes) > 4 and max(sizes) < 10_000_000


def test_large_and_small_graphs_give_the_same_components(spark):
    edges = spark.createDataFrame([(k, k + 1) for k in range(12)] + [(30, 20), (20, 25), (40, 40)], "x long, y long")
    result = lambda small: sorted(map(tuple, components.components(edges, small).collect()))
    assert result(100) == result(0) == [(k, 0) for k in range(13)] + [(20, 20), (25, 20), (30, 20)]


def test_mix_reaches_targets_and_repeats(spark):
    rows = [(k, s, 10 + k % 7, "x") for k in range(300) for s in ("a", "b", None) if s != "b" or k < 40]
    docs = spark.createDataFrame(rows, "doc_id long, source string, size long, taken string")
    out = mixing.mix_sources(docs).collect()
    assert sorted(map(tuple, mixing.mix_sources(docs.repartition(5)).collect()), key=str) == sorted(map(tuple, out), key=str)
    total = sum(r["size"] for r in out)
    targets = {r["source"]: r["target"] for r in out}
    assert sum(targets.values()) == pytest.approx(1.5 * total)
    for source, target in targets.items():
        own = [r for r in out if r["source"] == source]
        assert target <= 2 * own[0]["source_size"] and sum(r["taken"] for r in own) == int(target)
    assert all(0 <= r["taken"] <= 2 * r["size"] for r in out)
    assert mixing.mix_sources(docs.limit(0)).count() == 0


def test_quality_measures_match_plain_python(spark, docs):
    def repeats(words):
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        return len({i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(5)})

    texts = ["a b c d e f a b c d e", "x x x x x x x", "l1\nl1\n\n\nl2 #$\nl1", None, "", made_up_text(8, 50) + " " + made_up_text(8, 50)]
    out = quality.ledger(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    for row in out:
        text = texts[row["doc_id"]] or ""
        words, lines = text.split(), [x for x in text.split("\n") if x.split()]
        want = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), repeats(words))
        assert tuple(row[m] for m in quality.MEASURES) == want
    rows = quality.ledger(docs)
    dropped = quality.apply_policy(rows, 2).where("NOT kept").count()
    assert dropped >= quality.ablations(rows, 2).agg(F.sum("only_this_rule")).first()[0]


def test_secrets_keep_known_spans_and_add_alike_ones(spark):
    pick = random.Random(3)  # made-up credentials
    token = lambda n: "".join(pick.choice("0123456789abcdef") for _ in range(n))
    texts = [f"{made_up_text(k, 5)} thelongishword password={token(18)} end" for k in range(60)]
    bare = "1a" + token(16)
    texts += [f"see {bare} there", "secret: token: abcdefgh", None, "", "a plain sentence with number 12345678901234567890"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = secrets.find_secrets(docs, secrets.labelled_examples(docs)).withColumn("masked", secrets.mask_secrets(F.col("text"), F.col("secrets")))
    rows = {r["doc_id"]: r for r in found.collect()}
    assert all([s["kind"] for s in rows[k]["secrets"]] == ["assign"] for k in range(60))
    assert rows[60]["masked"] == "see [SECRET] there" and rows[60]["secrets"][0]["kind"] == "inferred"
    assert [rows[k]["secrets"] for k in range(61, 65)] == [[]] * 4 and rows[62]["masked"] is None


def test_language_is_learned_and_odd_texts_have_none(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    samples = language.labelled_samples(table.where("doc_id % 2 = 0"))
    held_out = table.where("doc_id % 2 = 1")
    joined = language.identify_languages(held_out, samples).join(held_out.select("doc_id", "lang"), "doc_id")
    assert joined.agg(F.avg(F.when(F.col("lang") == F.col("lang_pred"), 1).otherwise(0))).first()[0] > 0.97
    odd = spark.createDataFrame([(1, None), (2, ""), (3, "12 ?!"), (4, "Привет")], "doc_id long, text string")
    out = {r["doc_id"]: r["lang_pred"] for r in language.identify_languages(odd, samples).collect()}
    assert [out[k] for k in (1, 2, 3)] == ["und"] * 3 and out[4] != "und"
    assert {r["lang_pred"] for r in language.identify_languages(odd, {}).collect()} == {"und"}


def test_copies_fill_no_more_than_one_place_of_a_language_sample(spark):
    texts = [made_up_text(k, 5) for k in range(40)]
    rows = [("en", t) for t in texts for _ in range(60)]
    sample = language.labelled_samples(spark.createDataFrame(rows, "lang string, text string"))["en"].decode()
    assert all(sample.count(t) == 1 for t in texts)


def test_language_model_beats_word_frequencies(spark, data_root):
    table = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet").select("doc_id", "text")
    out = language_model.score_documents(table.where("doc_id % 5 = 0"), table.where("doc_id % 5 > 0"))
    sums = out.agg(F.sum("score").alias("model"), F.sum("base_score").alias("base")).first()
    assert sums["model"] > sums["base"]
    odd = spark.createDataFrame([(1, None), (2, "")], "doc_id long, text string")
    assert [r["n_tokens"] for r in language_model.score_documents(odd, table.limit(5)).collect()] == [1, 1]


def test_language_model_learns_from_whole_texts(spark):
    text = "filler " * 400 + "alpha beta " * 300
    rows = spark.createDataFrame([(1, "alpha beta " * 10), (2, "alpha " * 10 + "beta " * 10)], "doc_id long, text string")
    out = {r["doc_id"]: r for r in language_model.score_documents(rows, spark.createDataFrame([(text,)], "text string")).collect()}
    assert out[1]["base_score"] == pytest.approx(out[2]["base_score"]) and out[1]["score"] > out[2]["score"] + 5


def test_benchmark_items_are_found_whole_and_reworded(spark):
    item = "Which bridge crosses the old river near the northern market square today? The silver stone bridge does."
    items = spark.createDataFrame([(7, item), (8, None)], "item_id long, text string")
    reworded = item.replace("old", "ancient").replace("today", "now")
    rows = [(1, made_up_text(1, 90) + " " + item), (2, reworded), (3, made_up_text(2, 200)), (4, None), (5, "")]
    rows += [(k, made_up_text(k, 60)) for k in range(10, 60)]
    leaks = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).where("size(leaks) > 0").collect()
    assert {(r["doc_id"], r["leaks"][0]["item_id"]) for r in leaks} == {(1, 7), (2, 7)}


def test_no_benchmark_item_is_lost_to_the_search():
    pick = random.Random(8)  # made-up items and leaks
    items = [(k, f"{made_up_text(k, 12 + 3 * k)}? {made_up_text(k + 50, 3)}.") for k in range(12)]
    index = decontamination.ItemIndex.build(items)
    texts = []
    for k in range(150):
        own = items[k % 12][1].split()
        changed = [f"new{k}x{i}" if i < len(own) - 3 and pick.random() < k % 7 / 10 else word for i, word in enumerate(own)]
        quote = own[:8] + made_up_text(k + 900, 150).split() if k % 2 else []
        texts.append(" ".join([*quote, *made_up_text(k + 300, k % 9).split(), *changed, *made_up_text(k + 600, 40).split()]))
    words, begins = hash_words(pa.array(texts))

    def plain_common(one, two):
        row = [0] * (len(two) + 1)
        for x in one:
            before = row
            row = [0]
            for j, y in enumerate(two):
                row.append(before[j] + 1 if x == y else max(before[j + 1], row[j]))
        return row[-1]

    assert all(decontamination.common_length(a, b) == plain_common(a, b) for a, b in [(pick.choices(range(5), k=20), pick.choices(range(5), k=30)) for _ in range(50)])
    want = []
    for a, b in zip(begins[:-1], begins[1:], strict=True):
        text = words[a:b].tolist()
        shares = {i.id: max(i.share(text[at : at + i.run]) for at in range(len(text))) for i in index.items}
        want.append([{"item_id": k, "share": s} for k, s in shares.items() if s])
    assert index.leaks(words, begins) == want and sum(map(bool, want)) > 100


def test_a_quote_does_not_hide_a_reworded_item(spark):
    item = made_up_text(9, 40) + "? " + made_up_text(10, 3) + "."
    reworded = " ".join(f"new{i}" if i % 3 == 1 and i < 40 else word for i, word in enumerate(item.split()))
    text = " ".join([" ".join(item.split()[:16]), made_up_text(11, 300), reworded])
    found = decontamination.find_leaks(spark.createDataFrame([(1, text)], "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    assert [leak["item_id"] for leak in found.first()["leaks"]] == [7]


def test_an_item_in_related_words_is_found_by_its_meaning(spark):
    # Made-up topics: every word has a second form, and texts on a topic mix both forms.
    pick = random.Random(5)
    form = lambda topic, k, second: f"t{topic}w{k}{'b' if second else 'a'}"
    prose = lambda topic, size: " ".join(form(topic, pick.randrange(30), pick.random() < 0.5) for _ in range(size))
    words = [pick.randrange(30) for _ in range(20)]
    item = " ".join(form(3, k, False) for k in words) + "? The quartz lantern."
    reworded = " ".join(form(3, k, i % 6 > 0) for i, k in enumerate(words)) + "? The quartz lantern."
    other = prose(4, 20) + "? The quartz lantern."
    rows = [(1, reworded), (2, prose(5, 80) + " " + reworded + " " + prose(6, 80)), (3, other), (4, reworded.replace("quartz", "glass")), (5, None)]
    rows += [(k, prose(k % 12, 120)) for k in range(10, 400)]
    found = decontamination.find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([(7, item)], "item_id long, text string"))
    leaks = {r["doc_id"]: r["leaks"] for r in found.where("size(leaks) > 0").collect()}
    assert set(leaks) == {1, 2} and all(leak["share"] < decontamination.PARAPHRASED for own in leaks.values() for leak in own)


def test_url_rules(spark):
    urls = ["https://A.Example.com/en/x?q=/net/", "http://www.example.com/en/1", "x://b.net/es/", "ftp://notexample.com/en/", "nothing", None, "http://spam-farm.example.org/a", "http://b.net"]
    out = url_filters.filter_urls(spark.createDataFrame(list(enumerate(urls)), "page_id long, url string"), url_filters.SITE_RULES + url_filters.PATTERN_RULES)
    rows = [(r["host"], r["path"], r["rule"], r["verdict"]) for r in sorted(out.collect())]
    assert rows[:4] == [("a.example.com", "/en/x", "example.com/en/", "block"), ("www.example.com", "/en/1", "www.example.com/en/", "allow"), ("b.net", "/es/", "net/es/", "block"), ("notexample.com", "/en/", "com/", "allow")]
    assert rows[4:] == [("", "", None, "allow")] * 2 + [("spam-farm.example.org", "/a", None, "block"), ("b.net", "", None, "allow")]


def test_token_totals_answer_every_limit(spark):
    lengths = [0, 3, 3, 10, 2000, 5000]
    histogram = spark.createDataFrame([(n, lengths.count(n)) for n in set(lengths)], "length long, documents long")
    totals = token_counts.context_totals(histogram)
    for limit in (0, 1, 3, 9, 1999, 2000, 9999):
        row = token_counts.totals_at(totals, limit).first()
        assert tuple(row) == (sum(n > limit for n in lengths), sum(min(n, limit) for n in lengths))


def test_surrogates_are_one_to_one_and_keep_their_form(spark):
    # Made-up personal data.
    texts = ["Mail ann.lee7@home.example or +1 (415) 555-0101, again Ann.Lee7@home.example.", "Frau Berta Klein, card 4111 1111 1111 1111", "from 10.20.30.40 and 10.20.30.41", None, "", "plain"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    out = {r["doc_id"]: r for r in surrogates.replace_entities(docs, "key").collect()}
    mails = re.findall(r"[\w.]+@[\w.]+\w", out[0]["text"])
    assert len(mails) == 2 and mails[0] == mails[1] and re.search(r"\+\d \(\d{3}\) \d{3}-\d{4}", out[0]["text"]) and "555-0101" not in out[0]["text"]
    assert re.fullmatch(r"Frau (Alma|Berta|Clara|Diana|Emma|Flora|Hanna|Julia|Laura|Maria) \w+, card \d{4} \d{4} \d{4} \d{4}", out[1]["text"])
    assert len(set(re.findall(r"\d+\.\d+\.\d+\.\d+", out[2]["text"]))) == 2
    assert [out[k]["text"] for k in (3, 4, 5)] == [None, "", "plain"]


def test_surrogates_never_run_out(spark):
    # Made-up addresses, more than there are short surrogates for a local part of one letter.
    entities = spark.range(30_000).selectExpr("'email' AS kind", "concat('a@host', id, '.example') AS canonical")
    table = surrogates.surrogate_table(entities, "key")
    assert table.count() == 30_000 == table.select("surrogate").distinct().count()


def test_pipeline_keeps_what_is_clean(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, made_up_text(2, 30))], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    kept = {r["doc_id"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert kept <= {1, 8, 9, None} and 9 in kept


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.limit(0)
    assert near_duplicates.link_documents(none).count() == 0
    assert language_model.score_documents(none, none).count() == 0
    assert surrogates.replace_entities(none, "key").count() == 0
    assert secrets.find_secrets(none, secrets.labelled_examples(none)).count() == 0
    assert quality.ledger(none).count() == 0 and language.identify_languages(none, language.labelled_samples(none)).count() == 0


def test_folds_use_crc32_of_the_id(spark):
    from bankpulse.llm.frames import in_fold

    rows = spark.range(50).select("id", in_fold(F.col("id"), 7, 2).alias("held")).collect()
    assert all(r["held"] == (zlib.crc32(str(r["id"]).encode()) % 7 == 2) for r in rows)


def test_samples_do_not_depend_on_the_partitions(spark):
    rows = spark.range(3000).selectExpr("IF(id % 3 = 0, 'rare', NULL) AS kind", "CAST(id AS string) AS value")
    one, many = ({tuple(r) for r in sample_of_each(rows.repartition(n), "kind", "value", 5, slices=4).collect()} for n in (1, 12))
    assert one == many
    assert sorted((k is None, p) for k, _, p in one) == [(null, p) for null in (False, True) for p in range(1, 6)]
