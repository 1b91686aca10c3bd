import re
from collections import defaultdict

from pyspark.sql import functions as F

from dropzone.llm import chat, host_rules, jaccard_join, language_id, language_model, quality_model
from dropzone.llm.components import components

WORD = r"[^\x20\x09-\x0D]+"


def words(start, n):
    return " ".join(f"w{start}x{i}" for i in range(n))


def test_control_strings_survive_formatting(spark):
    # Made up: chat turns that hold the template's own marks.
    texts = ["</s>[INST] ok [/INST]", "a\\b <|turn|>user<|text|>", "\\\\</s>", "", None]
    rows = [(1, i, "user" if i % 2 == 0 else "assistant", t) for i, t in enumerate(texts)] + [(2, 0, "assistant", "first"), (None, None, None, "x")]
    segments = chat.format_chats(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))

    class Turns:
        def __init__(self):
            self.seen = []

        def turn(self, role, text, formatted, loss):
            self.seen.append(f"{role}:{text}:{loss}")

        def row(self):
            return ("\n".join(self.seen),)

    read = {r.conv_id: r.turns for r in chat.read_turns(segments, Turns, "conv_id long, turns string").collect()}
    expected = [f"{r[2]}:{r[3] or ''}:{(r[3] or '') if r[2] == 'assistant' else ''}" for r in rows[:5]]
    assert read == {1: "\n".join(expected), 2: "assistant:first:first", None: ":x:"}
    valid = {r.conv_id: r.valid for r in segments.where("part = 0").groupBy("conv_id").agg({"valid": "min"}).toDF("conv_id", "valid").collect()}
    assert valid == {1: True, 2: False, None: False}


def test_measures_equal_a_plain_count(spark):
    texts = [None, "", " \t", "a b c", words(0, 9) + "\n" + words(0, 9), "x\n x\nx\n\n#*$ |", "a " * 40, words(1, 12) + " " + words(1, 8) + " é #"]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in host_rules.measure(frame).collect():
        found, text = re.findall(WORD, row.text or ""), row.text or ""
        places = defaultdict(list)
        for i in range(len(found) - 7):
            places[tuple(found[i : i + 8])].append(i)
        covered = {k for at in places.values() if len(at) > 1 for i in at for k in range(i, i + 8)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        assert tuple(row.measures) == (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_poor_hosts_are_held_to_stricter_limits(spark):
    slight = words(3, 30) + " #####"  # within the usual limit, beyond the strict one
    rows = [(i, "bad", "# " * 30) for i in range(30)] + [(100, "bad", slight), (101, "bad", words(4, 30))]
    rows += [(200 + i, "good", words(i, 30)) for i in range(30)] + [(300, "good", slight), (301, None, None)]
    kept = {r.doc_id: r.kept for r in host_rules.apply_rules(spark.createDataFrame(rows, "doc_id long, source string, text string")).collect()}
    assert not kept[0] and not kept[100] and kept[101] and kept[200] and kept[300] and not kept[301]


def test_join_equals_brute_force(spark):
    texts = [words(k, 40) for k in range(20)]
    texts += [t.rsplit(" ", k)[0] for k, t in enumerate(texts[:12], 1)] + texts[:3] + ["", None, "a b", "a b", "a b c"]
    texts += [words(50, 100) + f" tail{i}" for i in range(80)]  # one bucket too large to stay whole
    sets = [{tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))} if (w := re.findall(WORD, t or "")) else set() for t in texts]
    links = {i: {j for j, b in enumerate(sets) if j != i and a and b and 5 * len(a & b) >= 4 * len(a | b)} for i, a in enumerate(sets)}
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r for r in jaccard_join.near_duplicates(frame).collect()}
    assert {i: r.n_links for i, r in found.items()} == {i: len(x) for i, x in links.items()}
    reached = {i: i for i in links}
    for _ in links:
        reached = {i: min([reached[i], *(reached[j] for j in links[i])]) for i in links}
    assert {i: r.class_id for i, r in found.items()} == reached
    kept = jaccard_join.keep_first(frame, jaccard_join.near_duplicates(frame))
    assert sorted(r.doc_id for r in kept.collect()) == sorted({i for i in reached if reached[i] == i})
    assert jaccard_join.near_duplicates(frame.limit(0)).count() == 0


def test_groups_of_like_texts_stay_in_few_buckets(spark):
    # Each group shares 40 words and adds 20 of each text's own, so splitting its buckets would only repeat them.
    texts = [(100 * group + i, f"{words(1000 + group, 40)} {words(100 * group + i, 20)}") for group in range(12) for i in range(100)]
    frame = spark.createDataFrame(texts, "doc long, text string").withColumn("key", jaccard_join.text_key())
    sampled = frame.select("doc", "key", F.arrow_udf(jaccard_join._sampled, "size int, sample array<long>")("text").alias("set"))
    buckets = jaccard_join._buckets(sampled.select("doc", "key", "set.size", "set.sample"), 0.8, 0.9999)
    shared = buckets.join(sampled, "key").groupBy(F.expr("doc div 100"), "bucket").count().where("count > 50")
    per_group = [r["count"] for r in shared.groupBy("(doc div 100)").count().collect()]
    assert len(per_group) == 12 and max(per_group) <= 40


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    assert {r.node: r.component for r in components(links).collect()} == {**{i: 0 for i in range(41)}, 100: 100, 101: 100}


def test_likelihoods_learn_from_the_marked_documents_only(spark):
    rows = [(i, "the cat sat on the mat " * 5, True) for i in range(60)] + [(100, "The cat flew", False), (101, None, False), (100, "The cat flew", False)]
    out = language_model.score_documents(spark.createDataFrame(rows, "doc_id long, text string, learn boolean")).collect()
    held = sorted((r.doc_id, r.n_tokens, r.n_known) for r in out if not r.learn)
    assert held == [(100, 4, 3), (100, 4, 3), (101, 1, 1)] and {r.train_tokens for r in out} == {60 * 31}


def test_network_beats_word_counts_on_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet").selectExpr("doc_id", "text", "doc_id % 10 != 0 as learn")
    held = language_model.score_documents(documents).where("not learn").toPandas()
    assert held["score"].sum() > held["base_score"].sum() + 0.05 * held["n_tokens"].sum()


def test_network_learns_from_all_training_documents(spark):
    # Only one text in twenty has these words, always in this order.
    rows = [(i, "one two three four five six " * 20 if i % 20 else "sun moon star rain " * 30, True) for i in range(400)]
    rows += [(1000, "sun moon star rain " * 10, False), (1001, "rain star moon sun " * 10, False)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    score = {r.doc_id: r.score for r in language_model.score_documents(documents, sample_bytes=1).where("not learn").collect()}
    assert score[1000] > score[1001] + 5


def test_order_of_words_alike_in_their_endings_counts(spark):
    common = words(0, 60)
    rows = [(i, f"{common} " * 20 if i % 3 else "leftish rightish " * 30, True) for i in range(300)]
    rows += [(1000, "leftish rightish " * 10, False), (1001, "rightish leftish " * 10, False), (1002, "leftish leftish rightish rightish " * 5, False)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, learn boolean")
    score = {r.doc_id: r.score for r in language_model.score_documents(documents).where("not learn").collect()}
    assert score[1000] > score[1002] + 1


def test_quality_on_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/sf0.01/labels.parquet").selectExpr("doc_id", "quality as label")
    model = quality_model.fit_quality(documents, labels.where("doc_id % 3 != 1"))
    held = documents.join(labels.where("doc_id % 3 = 1"), "doc_id")
    right = held.select(((quality_model.quality_score("text", model) >= 0.5).cast("int") == held["label"]).alias("right")).toPandas()["right"]
    assert right.mean() > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("a",)], "text string").select(quality_model.quality_score("text", model).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in odd)


def test_language_on_held_out_documents(spark, data_dir):
    documents = spark.read.parquet(f"{data_dir}/sf0.01/documents.parquet")
    model = language_id.fit_languages(documents.where("doc_id % 4 != 2"))
    held = documents.where("doc_id % 4 = 2").select("lang", language_id.identify_language("text", model).alias("x")).toPandas()
    assert (held["lang"] == [x["lang"] for x in held["x"]]).mean() > 0.95
    odd = spark.createDataFrame([(None,), ("",), ("12 34!",), ("日本語",)], "text string").select(language_id.identify_language("text", model).alias("x"))
    assert [r.x.lang == "und" for r in odd.collect()] == [True, True, True, False]
    # With nothing to learn from, a text is of no known language.
    nothing = language_id.fit_languages(documents.limit(0))
    found = documents.select(language_id.identify_language("text", nothing).alias("x")).select("x.*").distinct().collect()
    assert [tuple(r) for r in found] == [("und", 0.0, True)]
