from __future__ import annotations

import random

from pyspark.sql import functions as F

from ledgerline.llm.language_codes import language_code
from ledgerline.llm.language_id import identify_languages, known_languages, page_languages

SCHEMA = "doc_id long, text string, lang string, source string, language string"
WORDS = {
    "en": "the house and that with water which there would their people through where thing".split(),
    "de": "das haus und nicht wasser welche dort würde ihre menschen durch wo sache zwischen".split(),
    "fr": "la maison et pas eau quelle où serait leurs gens chose entre toujours être beaucoup".split(),
}


def corpus(n=240, wrong=0.1):
    rng = random.Random(4)
    rows = []
    for i in range(n):
        true = rng.choice(list(WORDS))
        stated = rng.choice(["en", "de-AT", "fr", None, "??"]) if rng.random() < wrong else true
        rows.append((i, " ".join(rng.choices(WORDS[true], k=rng.randint(5, 60))), stated, f"www.{true}{i % 3}.example.{true}", true))
    return rows


def test_corrects_wrong_declarations(spark):
    found = identify_languages(spark.createDataFrame(corpus(), SCHEMA), F.col("lang"), F.col("source"))
    rows = found.select("row.language", F.col("language").alias("found")).collect()
    assert sum(a == b for a, b in rows) >= 0.98 * len(rows)


def test_host_decides_where_the_text_cannot(spark):
    odd = [(900, "xq", None, "www.de0.example.de", "own"), (901, "xq", None, "www.fr1.example.fr", "own")]
    kept = known_languages(spark.createDataFrame(corpus() + odd, SCHEMA)).where("doc_id >= 900")
    assert {r.doc_id: (r.lang, r.language) for r in kept.collect()} == {900: ("de", "own"), 901: ("fr", "own")}


def test_odd_rows(spark):
    odd = [(900, None, None, None, None), (901, "", "en", "a", None), (902, "123 !!", "en", None, None), (None, "the house and water", "en", None, None)]
    docs = spark.createDataFrame(corpus() + odd, SCHEMA)
    kept = known_languages(docs)
    assert kept.columns == docs.columns
    assert [r.doc_id for r in kept.where("doc_id >= 900 or doc_id is null").collect()] == [None]
    assert known_languages(docs.limit(0)).count() == 0


def test_corpus_without_declared_languages_stays(spark):
    odd = [(900, None, None, None, None), (901, "", "en", "a", None), (902, "123 !!", "en", None, None)]
    for lang in (None, "??"):
        docs = spark.createDataFrame(corpus() + odd, SCHEMA).withColumn("lang", F.lit(lang).cast("string"))
        kept = known_languages(docs).select("doc_id", "lang").collect()
        assert sorted(kept) == [(i, lang) for i in range(240)]


def test_codes_and_names_of_languages(spark):
    expected = {
        "en-GB": "en", " ENG ": "en", "English": "en", "ger": "de", "deu_AT": "de", "fil": "fil", "Cebuano": "ceb",
        "Scottish Gaelic": "gd", "und": None, "mul": None, "??": None, "": None, None: None,
    }
    rows = spark.createDataFrame([(k,) for k in expected], "declared string").select("declared", language_code(F.col("declared")).alias("code"))
    assert {r.declared: r.code for r in rows.collect()} == expected


def test_languages_with_long_codes(spark):
    longer = {"en": "English", "de": "deu", "fr": "fil", None: None}
    docs = spark.createDataFrame([(i, text, longer.get(lang), host, true) for i, text, lang, host, true in corpus()], SCHEMA)
    rows = known_languages(docs).select("lang", "language").collect()
    assert len(rows) >= 235
    assert sum(found == {"fr": "fil"}.get(true, true) for found, true in rows) >= 0.98 * len(rows)


def test_pages_tell_their_language(spark, tmp_path):
    # Pages made up for the test; the first tag of some is very long, and scripts are no text.
    rng = random.Random(5)
    rows = []
    for i in range(90):
        lang = list(WORDS)[i % 3]
        tag = f"<html class='{'x ' * 900 if i % 2 else ''}' lang=\"{lang}\">"
        text = " ".join(rng.choices(WORDS[lang], k=30)) if i < 60 else "xq"
        rows.append((i, f"https://www.{lang}.example/{i}", f"{tag}<script>the that with</script><p>{text}</p></html>"))
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    found = {r.page_id: r.language for r in page_languages(spark, str(tmp_path)).collect()}
    assert found == {i: list(WORDS)[i % 3] for i in range(90)}
