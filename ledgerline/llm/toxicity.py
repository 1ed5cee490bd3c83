"""Toxicity by two Kneser-Ney models, one of toxic and one of ordinary texts.

Both models spell out words letter by letter, each letter after up to seven
before it. An expression, such a row of letters, counts once for each text of
the class that holds its word. Counts are discounted, and what that frees goes
to the letter's chance in both classes together. That chance backs off in turn
to shorter expressions, which count by how many different letters they follow.
Rare expressions so weigh the same in both models, while insults and their
inflections do not. A text's score comes from the log-likelihood ratio per word
of its most suspicious passage and of the whole text, as a few insults would
vanish in the average of a long text.
"""

from __future__ import annotations

from itertools import repeat
from math import fsum

import numpy as np
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerline.llm.batches import byte_values, map_texts, per_task
from ledgerline.llm.labelled import held_out, labelled_sample
from ledgerline.session import materialize

# Labelled documents per class that the models learn from; the bound keeps the models small enough to broadcast.
SAMPLE_PER_CLASS = 3000
PASSAGE_WORDS = 10
DISCOUNT = 0.75
# Letters in the longest expressions.
ORDER = 8
# Texts' worth of shared counts that each model starts from, and texts that must hold an expression
# for the classes to differ on it.
PRIOR_TEXTS = 1.0
MIN_TEXTS = 5
THRESHOLD = 0.3
# Each half of the sample has a model for calibration; the last one learns from both.
WHOLE = 2
# Words whose ratios a task keeps for its next texts, some 30 MB.
WORDS_KEPT = 200_000
COUNTS = ("n00", "n01", "n10", "n11")

# Letters, digits and non-ASCII characters make words; A-Z are lower-cased.
_TABLE = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))


def _words(text: bytes) -> list[bytes]:
    return text.translate(_TABLE).split()


def _discounted(n: Column, total: Column, kinds: Column, backoff: Column, prior: float = 0.0) -> Column:
    """A letter's chance after others: ``backoff`` gets what the discount frees, and ``prior`` more counts."""
    return (F.greatest(n - DISCOUNT, F.lit(0.0)) + (DISCOUNT * kinds + prior) * backoff) / (total + prior)


def expression_counts(sample: DataFrame) -> DataFrame:
    """Texts per expression x, half of the sample and class (0 ordinary, 1 toxic); ``sample`` has text, label and half.

    x is split into its last letter and the context before it. The columns n00
    to n11 name the half, then the class.
    """

    def distinct(batch):
        return {"words": [[*set(_words(t))] for t in byte_values(batch["text"])]}

    words = map_texts(sample, distinct, "words array<binary>", keep=("label", "half")).select("half", "label", F.explode("words").alias("word"))
    words = words.groupBy(F.concat(F.lit(b" "), "word", F.lit(b" ")).alias("word")).agg(
        *[F.count_if((F.col("half") == half) & (F.col("label") == label)).alias(f"n{half}{label}") for half in (0, 1) for label in (0, 1)]
    )
    # Each letter with the letters before it; a space stands for either end of the word.
    letters = F.transform(
        F.sequence(F.lit(2), F.length("word")),
        lambda end: F.struct(
            F.substring("word", F.greatest(end - ORDER + 1, F.lit(1)), F.least(end, F.lit(ORDER)) - 1).alias("context"),
            F.substring("word", end, F.lit(1)).alias("letter"),
        ),
    )
    found = words.select(F.explode(letters).alias("x"), *COUNTS).groupBy("x.context", "x.letter")
    return found.agg(*[F.sum(c).alias(c) for c in COUNTS])


def shared_backoff(counts: DataFrame) -> DataFrame:
    """A letter's chance after shorter contexts, for each expression that ``MIN_TEXTS`` texts hold.

    Shorter expressions count by the different letters before them, in both
    classes and halves together.
    """
    starts = F.sequence(F.lit(2), F.length("context") + 1)

    def rest(start: Column) -> Column:
        return F.substring("context", start, F.length("context")).alias("context")

    shorter = F.transform(starts, lambda s: F.struct(F.substring("context", s - 1, F.lit(1)).alias("first"), rest(s)))
    longer = counts.select("letter", F.explode(shorter).alias("end")).select("end.context", "letter", "end.first").distinct()
    # A context has at most 256 letters after it, so each window is small.
    after = Window.partitionBy("context")
    follows = longer.groupBy("context", "letter").agg(F.count(F.lit(1)).alias("n"))
    step = F.struct(F.length("context").alias("size"), "n", F.sum("n").over(after).alias("total"), F.count("n").over(after).alias("kinds"))
    follows = follows.select("context", "letter", step.alias("step"))
    kept = counts.where(sum(map(F.col, COUNTS)) >= MIN_TEXTS)
    ends = kept.select(F.col("context").alias("whole"), "letter", F.explode(F.transform(starts, rest)).alias("context"))
    chance = F.aggregate(F.sort_array(F.collect_list("step")), F.lit(1 / 256), lambda p, s: _discounted(s["n"], s["total"], s["kinds"], p))
    return ends.join(follows, ["context", "letter"]).groupBy(F.col("whole").alias("context"), "letter").agg(chance.alias("backoff"))


def expression_ratios(counts: DataFrame) -> DataFrame:
    """Log-likelihood ratio, toxic against ordinary, of each expression that ``MIN_TEXTS`` texts of a model hold.

    Models 0 and 1 learn from either half of the sample, model ``WHOLE`` from both.
    """
    after = Window.partitionBy("context")
    models = []
    for model in (0, 1, WHOLE):
        own = [F.col(f"n0{y}") + F.col(f"n1{y}") if model == WHOLE else F.col(f"n{model}{y}") for y in (0, 1)]
        stats = [
            F.struct(n.alias("n"), F.sum(n).over(after).alias("total"), F.count_if(n > 0).over(after).alias("kinds"))
            for n in (*own, own[0] + own[1])
        ]
        models.append(F.struct(F.lit(model).alias("model"), *[x.alias(name) for x, name in zip(stats, ("ordinary", "toxic", "both"), strict=True)]))
    rows = counts.select("context", "letter", F.array(*models).alias("models")).select(
        "context", "letter", F.explode(F.filter("models", lambda m: m["both"]["n"] >= MIN_TEXTS)).alias("m")
    )

    def chance(name: str, backoff: Column, prior: float = 0.0) -> Column:
        return _discounted(*[F.col(f"m.{name}.{c}") for c in ("n", "total", "kinds")], backoff, prior)

    rows = rows.join(shared_backoff(counts), ["context", "letter"]).withColumn("shared", chance("both", F.col("backoff")))
    ratio = F.log(chance("toxic", F.col("shared"), PRIOR_TEXTS) / chance("ordinary", F.col("shared"), PRIOR_TEXTS))
    return rows.select("m.model", F.concat("context", "letter").alias("x"), F.col("m.ordinary.n").alias("ordinary"), ratio.alias("ratio"))


class SpellingModels:
    """Log-likelihood ratios of expressions, toxic against ordinary, from two Kneser-Ney models.

    ``usual`` is the mean ratio of the words of ordinary texts.
    """

    def __init__(self, ratio: dict[bytes, float], usual: float = 0.0):
        self.ratio, self.usual = ratio, usual

    def of_word(self, word: bytes) -> float:
        """The ratio of a whole word; expressions that few texts hold are as likely in both classes."""
        word = b" " + word + b" "
        return sum(map(self.ratio.get, (word[max(0, end - ORDER) : end] for end in range(2, len(word) + 1)), repeat(0.0)))

    def features(self, words: list[bytes], ratios: dict[bytes, float]) -> np.ndarray:
        """How far the mean ratio per word exceeds that of ordinary texts: in the highest passage and the whole text.

        Words that a text lacks to fill a passage count as ordinary, so very
        short and empty texts show no excess. ``ratios`` collects the words'
        ratios, for other texts.
        """
        if not words:
            return np.zeros(2)
        # Asked word by word: a difference of sets would walk through all of ``ratios`` for each text.
        ratios.update([(w, self.of_word(w)) for w in set(words) if w not in ratios])
        total = np.concatenate([[0.0], np.cumsum([ratios[w] for w in words]) - self.usual * np.arange(1, len(words) + 1)])
        size = min(PASSAGE_WORDS, len(words))
        return np.array([(total[size:] - total[:-size]).max() / PASSAGE_WORDS, total[-1] / max(len(words), PASSAGE_WORDS)])


def fit_logistic(x: np.ndarray, y: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights and intercept of a lightly regularised logistic regression, by Newton's method."""
    x = np.column_stack([x, np.ones(len(x))])
    w = np.zeros(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.01 * np.eye(len(w))
        w += np.clip(np.linalg.solve(hessian, x.T @ (y - p) - 0.01 * w), -5, 5)
    return w


def spelling_models(sample: DataFrame) -> list[SpellingModels]:
    """The models of either half of ``sample`` and of all of it.

    Spark counts; only the ratios come to the driver, and the sample's size bounds them.
    """
    counts = materialize(expression_counts(sample), "expression-counts")
    # Each word has one expression that ends it.
    words = counts.where(F.col("letter") == F.lit(b" ")).agg(F.sum("n00"), F.sum("n10"), F.sum(F.col("n00") + F.col("n10"))).first()
    rows, models = expression_ratios(counts).toArrow(), []
    for model in (0, 1, WHOLE):
        own = rows.filter(pc.equal(rows["model"], model))
        ratios = own["ratio"].to_numpy()
        usual = fsum(ratios * own["ordinary"].to_numpy()) / max(1, words[model] or 0)
        models.append(SpellingModels(dict(zip(own["x"].to_pylist(), ratios.tolist(), strict=True)), usual))
    return models


class ToxicityModel:
    """Spelling models with a calibrated score: weights of the two features, and an intercept."""

    def __init__(self, models: SpellingModels, weights: np.ndarray):
        self.models, self.weights = models, weights

    def score(self, text: bytes, ratios: dict[bytes, float]) -> float:
        z = self.models.features(_words(text), ratios) @ self.weights[:2] + self.weights[2]
        return float(1 / (1 + np.exp(-np.clip(z, -30, 30))))


def fit_toxicity(sample: DataFrame, share: float) -> ToxicityModel:
    """Learn from labelled texts (doc_id, text, label). ``share`` is the share of toxic documents to expect."""
    sample = materialize(sample.withColumn("half", F.pmod(F.xxhash64("doc_id"), F.lit(2)).cast("int")), "toxicity-sample")
    classes = {r["label"] for r in sample.select("label").distinct().collect()}
    if len(classes) < 2:
        return ToxicityModel(SpellingModels({}), np.array([0.0, 0.0, 30.0 if classes == {1} else -30.0]))
    *halves, whole = spelling_models(sample)
    # The calibration sees each text through the model that did not learn from it.
    others = sample.sparkSession.sparkContext.broadcast(halves[::-1])

    def features(batch):
        ratios: tuple[dict, dict] = {}, {}
        texts = zip(batch["half"].to_pylist(), byte_values(batch["text"]), strict=True)
        x = [others.value[half].features(_words(t), ratios[half]) for half, t in texts]
        return {"passage": [a for a, _ in x], "all_words": [b for _, b in x]}

    seen = map_texts(sample, features, "passage double, all_words double", keep=("doc_id", "label"))
    x = np.array([tuple(r) for r in seen.orderBy("doc_id").select("passage", "all_words", "label").collect()], dtype=float)
    weights, toxic = fit_logistic(x[:, :2], x[:, 2]), x[:, 2].mean()
    weights[2] += np.log(share / (1 - share)) - np.log(toxic / (1 - toxic))
    return ToxicityModel(whole, weights)


def score_toxicity(docs: DataFrame, labels: DataFrame, per_class: int = SAMPLE_PER_CLASS) -> DataFrame:
    """Score every document; adds score (0 to 1) and predicted (1 from ``THRESHOLD`` on).

    Columns of these names are replaced; repeated rows are scored alike.
    ``labels`` (doc_id, toxic) must leave out held-out documents. NULL and
    empty texts score like ordinary ones. Without labels of
    both classes every score is near 0, or near 1 if only toxic ones exist.
    """
    share = labels.agg(F.avg(F.col("toxic").cast("double"))).first()[0] or 0.0
    model = fit_toxicity(labelled_sample(docs, labels, "toxic", per_class), min(max(share, 0.01), 0.99))
    model = docs.sparkSession.sparkContext.broadcast(model)

    def start():
        ratios: dict[bytes, float] = {}

        def score(batch):
            if len(ratios) > WORDS_KEPT:
                ratios.clear()
            scores = [model.value.score(t, ratios) for t in byte_values(batch["text"])]
            return {"score": scores, "predicted": [int(s >= THRESHOLD) for s in scores]}

        return score

    return map_texts(docs, per_task(start), "score double, predicted int")


def toxicity_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document; a quarter of the corpus is held out from learning."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").where(~held_out(4, 2))
    return score_toxicity(docs, labels).select("doc_id", held_out(4, 2).alias("held_out"), "score", "predicted")
