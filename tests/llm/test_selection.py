import pytest
from pyspark.sql import functions as F

from riskweave.llm import mixing, quality_rules
from tests.llm.conftest import prose


def plain_measures(text):
    """The measures straight from their definitions."""
    text = text or ""
    words = text.split()
    lines = [line for line in text.split("\n") if line.strip()]
    windows = [tuple(words[k:k + 8]) for k in range(len(words) - 7)]
    covered = {k + i for k, window in enumerate(windows) if windows.count(window) > 1 for i in range(8)}
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text),
            sum(line in lines[:k] for k, line in enumerate(lines)), len(covered), len(lines))


@pytest.mark.parametrize("text", [None, "", " \n\t", "a", "a b c d e f g h " * 3, prose(1) + "\n" + prose(1), "#x |\n#x |\n\né <b>",
                                  "x " * 30, prose(2) + " one two three four five six seven eight nine " * 2])
def test_measures(text):
    assert quality_rules.measure_text(text) == plain_measures(text)


def test_limits_follow_the_source(spark):
    """Half the texts of one source are full of symbols, as is normal there; elsewhere such a text fails."""
    rows = [(k, prose(k) + " #" * (20 if source == "tables" and k % 2 else 0), "en", source)
            for source in ("tables", "news") for k in range(300)]
    rows += [(1000, prose(1000) + " #" * 150, "en", "news"), (1001, "too short", "en", "news"), (1002, "same words again and again here " * 9, "en", "news")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string")
    kept = {row.doc_id for row in quality_rules.keep_good(docs).where("source = 'news' OR doc_id >= 1000").collect()}
    assert kept == set(range(300))
    assert quality_rules.keep_good(docs).where("source = 'tables'").count() == 300


def test_junk_does_not_move_its_limits(spark):
    """A fifth of a made-up source has a symbol in every third word or repeats most of its lines."""
    lines = ["\n".join(prose(k * 10 + line, 10) for line in range(10)) for k in range(300)]
    junk = {k: text + " #" * 50 if k % 2 else text + "\nyes" * 40 for k, text in enumerate(lines) if k % 10 < 2}
    repeated = {k: text + "\nyes\nyes\nno\nno\nno" for k, text in enumerate(lines) if k % 10 > 5}  # as is normal there
    docs = spark.createDataFrame([(k, junk.get(k, repeated.get(k, text)), "en", "a") for k, text in enumerate(lines)],
                                 "doc_id long, text string, lang string, source string")
    assert {row.doc_id for row in quality_rules.keep_good(docs).collect()} == set(range(300)) - set(junk)


def test_verdicts_agree_with_labels(spark, data_root):
    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    labels = spark.read.parquet(f"{data_root}/sf0.01/labels.parquet")
    kept = quality_rules.keep_good(docs).select("doc_id", F.lit(True).alias("kept"))
    long_enough = docs.where("size(split(trim(text), '\\\\s+')) >= 20").select("doc_id")
    share = {row.quality: row.share for row in long_enough.join(labels, "doc_id").join(kept, "doc_id", "left").groupBy("quality").agg(
        F.avg(F.coalesce("kept", F.lit(False)).cast("int")).alias("share")).collect()}
    assert share[0] < 0.1 and share[1] > 0.95


def test_word_lengths_are_limited_by_source(spark, data_root):
    """Each source's own spread decides, also where it is small."""
    docs = spark.read.parquet(f"{data_root}/sf0.1/documents.parquet").select("lang", "source", "text")
    measured = quality_rules.measure(docs).select("lang", "source", "_counts.*").cache()
    found = {row._for_source: row._limits.word_length for row in quality_rules.limits(measured).where("_for_lang = 'en'").collect()}
    medians = measured.where("lang = 'en'").groupBy("source").agg(F.expr("median(word_chars / n_words)").alias("m")).collect()
    assert len(set(found.values())) > len(found) / 2
    assert all(found[row.source] > row.m + 0.51 for row in medians)  # beyond the least distance


def test_unusual_column_names(spark):
    docs = spark.createDataFrame([(prose(k), "en", "a", k, k) for k in range(30)],
                                 "text string, lang string, source string, `page-url` long, n_words long")
    assert sorted(quality_rules.keep_good(docs).collect()) == sorted(docs.collect())


def test_odd_rows(odd_documents, no_documents):
    kept = quality_rules.keep_good(odd_documents)
    assert kept.schema.names == odd_documents.schema.names
    assert {4, 5, 6, 7}.isdisjoint(row.doc_id for row in kept.collect())
    assert kept.where("doc_id = 0").count() == 2  # repeated rows stay
    assert quality_rules.keep_good(no_documents).count() == 0


def test_targets_share_the_excess(spark):
    sizes = spark.createDataFrame([("a", 100), ("b", 1000), ("c", 1000), (None, 500)], "source string, source_size long")
    targets = {row.source: row.target for row in mixing.source_targets(sizes, [5, 2, 1]).collect()}
    # 3900 words; a stops at 200 and the last source, which weighs 5, at 1000; b and c share 2700 by 2 to 1, and b stops at 2000... 1800.
    assert targets == pytest.approx({"a": 200, None: 1000, "b": 1800, "c": 900})


def test_mix_meets_its_targets(spark):
    docs = spark.createDataFrame([(k, prose(k, 5 + k % 90), "ab"[k % 7 == 0]) for k in range(2000)], "doc_id long, text string, source string")
    plan = mixing.plan_mix(docs, [5, 2, 1]).cache()
    for row in plan.groupBy("source").agg(F.sum("taken").alias("taken"), F.first("target").alias("target")).collect():
        assert row.taken == pytest.approx(row.target, rel=0.002)
    assert plan.where("taken > 2 * size").count() == 0
    assert sorted(plan.collect()) == sorted(mixing.plan_mix(docs.repartition(5), [5, 2, 1]).collect())
    taken = {row.doc_id: row["count"] for row in mixing.mix(docs, [5, 2, 1]).groupBy("doc_id").count().collect()}
    assert taken == {row.doc_id: row.copies for row in plan.where("copies > 0").collect()}


def test_mix_of_odd_rows(odd_documents, no_documents):
    plan = mixing.plan_mix(odd_documents, [5, 2, 1]).cache()
    assert plan.count() == odd_documents.count()
    mix = mixing.mix(odd_documents, [5, 2, 1])
    assert mix.columns == odd_documents.columns
    assert mix.count() == plan.agg(F.sum("copies")).first()[0]
    assert mixing.mix(no_documents, [5, 2, 1]).count() == mixing.plan_mix(no_documents, [5, 2, 1]).count() == 0
