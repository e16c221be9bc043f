"""Toxicity scores that see through disguised spelling.

Words may be disguised by look-alike signs (``l0s3r``), by spacing (``l o s e r``)
or by repetition (``looooser``). A disguised word is read as a noisy channel: each
of its characters stands for one of a few letters or for none, and the Viterbi
path through these choices that a character model of the corpus finds likeliest
is the word that was meant. Long spellings and runs of single letters may hold
several words, so there the path may also end a word after any letter. Restored
words join the text before it is scored.

The score rests on words and word beginnings that labelled toxic texts use far
more than clean ones, and on how dense they are in the text.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from pitchside.llm.textbytes import Words, lowered, mixed, text_slices

#: Letters that a sign may stand for; an empty choice drops the sign.
LOOKALIKES = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "8": "b",
    "9": "g",
    "@": "a",
    "$": "s",
    "!": "i",
    "|": "il",
    "+": "t",
    "*": "aeiou",
    "#": "aeiou",
    ".": " ",
    "-": " ",
    "_": " ",
}
#: Longer spellings than this may be several words.
LONGEST_WORD = 24
#: Features are hashed to this many buckets.
BUCKETS = 1 << 20
#: Besides whole words, their first so many bytes are features.
BEGINNINGS = (4, 5, 6, 7, 8)


def letter_codes(data: np.ndarray) -> np.ndarray:
    """1 to 26 for letters, 0 for anything else."""
    return np.where((data >= 97) & (data <= 122), data - 96, 0).astype(np.int64)


def letter_triples(docs: DataFrame) -> np.ndarray:
    """Log-probabilities of a letter after two others, counted over all texts; at most 27 x 27 x 27."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(27**3, np.int64)
        for batch in batches:
            for _, data, _starts in text_slices(batch, "text"):
                code = letter_codes(lowered(data))
                total += np.bincount(code[:-2] * 729 + code[1:-1] * 27 + code[2:], minlength=27**3)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], names=["triple", "c"])

    found = docs.select("text").mapInArrow(count, "triple long, c long").groupBy("triple").agg(F.sum("c").alias("c")).toPandas()
    counts = np.full(27**3, 0.01)
    counts[found["triple"]] += found["c"]
    counts = counts.reshape(27, 27, 27)
    return np.log(counts / counts.sum(2, keepdims=True))


def restored(word: str, model: np.ndarray, several: bool = False) -> str:
    """The likeliest word behind a disguised spelling, by Viterbi search over the last two letters.

    With ``several``, the likeliest words, with spaces between. Each path is a
    chain of its letters, last one first.
    """
    paths: dict[tuple[int, int], tuple[float, tuple | None]] = {(0, 0): (0.0, None)}
    previous = ""
    for char in word:
        choices = LOOKALIKES.get(char, char if "a" <= char <= "z" else " ")
        if char == previous:
            choices += " "  # one more of the same may be mere repetition
        new: dict[tuple[int, int], tuple[float, tuple | None]] = {}
        for (a, b), (score, text) in paths.items():
            for letter in choices:
                if letter == " ":
                    state, total, longer = (a, b), score - 2.0, text
                else:
                    code = ord(letter) - 96
                    state, total, longer = (b, code), score + model[a, b, code], (letter, text)
                if state not in new or total > new[state][0]:
                    new[state] = total, longer
        if several:
            for (a, b), (score, text) in list(new.items()):
                if b and ((b, 0) not in new or score + model[a, b, 0] > new[b, 0][0]):
                    new[b, 0] = score + model[a, b, 0], (" ", text)
        paths, previous = new, char
    chain = max(((score + model[a, b, 0], text) for (a, b), (score, text) in paths.items()), key=lambda x: x[0])[1]
    letters = []
    while chain:
        letters.append(chain[0])
        chain = chain[1]
    return "".join(reversed(letters)).strip()


def disguised(words: Words) -> list[tuple[int, str, bool]]:
    """(text, spelling, whether it may be several words) of words with signs or repetition, and of runs of single letters.

    More than two equal characters in a row are given as two.
    """
    data, size = words.data, len(words.data)
    if not len(words):
        return []
    letter = (data >= 97) & (data <= 122)
    sign = np.isin(data, np.frombuffer("".join(LOOKALIKES).encode(), np.uint8))
    hit = np.zeros(size, bool)
    hit[1:-1] = sign[1:-1] & letter[:-2] & letter[2:]
    hit[:-1] |= sign[:-1] & letter[1:] & ~np.isin(data[:-1], np.frombuffer(b".-_*#", np.uint8))
    hit[1:] |= letter[:-1] & np.isin(data[1:], np.frombuffer(b"01345789$@", np.uint8))
    hit[:-2] |= letter[:-2] & (data[:-2] == data[1:-1]) & (data[:-2] == data[2:])
    within = np.append(0, np.cumsum(hit))
    lengths = words.end - words.begin
    chosen = np.flatnonzero((within[words.end] > within[words.begin]) & (lengths > 2))
    raw = data.tobytes()
    found = []
    for i in chosen.tolist():
        spelling = raw[words.begin[i] : words.end[i]].decode("utf-8", "ignore")
        spelling = re.sub(r"[^a-z0-9@$!|]+$", "", spelling)
        spelling = re.sub(r"(.)\1\1+", r"\1\1", spelling)
        found.append((int(words.text[i]), spelling, len(spelling) > LONGEST_WORD))
    single = np.append((lengths == 1) & letter[words.begin], False)
    edges = np.flatnonzero(np.diff(np.concatenate([[False], single]).astype(np.int8)))
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist(), strict=True):
        # A run may go on into the next text.
        cuts = [a, *(np.flatnonzero(np.diff(words.text[a:b])) + a + 1).tolist(), b]
        for c, d in zip(cuts[:-1], cuts[1:], strict=True):
            if d - c > 1:
                spelling = re.sub(r"(.)\1\1+", r"\1\1", data[words.begin[c:d]].tobytes().decode())
                found += [(int(words.text[c]), spelling, several) for several in (False, True)]
    return found


def feature_buckets(data: np.ndarray, starts: np.ndarray, model: np.ndarray, known: dict[tuple[str, bool], str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(text, bucket) of each feature of a slice, and the number of words of each text.

    ``known`` remembers restored spellings between calls.
    """
    texts, buckets = [], []
    words = Words(lowered(data), starts)
    counts = np.diff(words.first)
    meant: list[tuple[int, str]] = []
    for text, spelling, several in disguised(words):
        word = known.get((spelling, several))
        if word is None:
            word = restored(spelling, model, several)
            if len(known) > 1 << 18:
                known.clear()
            if len(spelling) <= 4 * LONGEST_WORD:
                known[spelling, several] = word
        if word != spelling or several:
            meant += [(text, w) for w in word.split()]
    extra = np.frombuffer(" ".join(w for _, w in meant).encode(), np.uint8)
    owners = np.array([t for t, w in meant if w], np.int64)
    for part, owner in ((words, words.text), (Words(extra, np.array([0, len(extra)])), owners)):
        # Signs after a word are not part of it.
        end = part.end.copy()
        for _ in range(3):
            last = part.data[end - 1] if len(end) else end
            end -= ((last < 97) | ((last > 122) & (last < 128))) & (end - part.begin > 1)
        lengths = end - part.begin
        texts.append(owner)
        buckets.append(part.ranges.of(part.begin, end))
        for n in BEGINNINGS:
            longer = lengths > n
            texts.append(owner[longer])
            buckets.append(mixed(part.ranges.of(part.begin[longer], part.begin[longer] + n) + np.uint64(n)))
    hashed = np.concatenate(buckets) & np.uint64(BUCKETS - 1)
    return np.concatenate(texts), hashed.astype(np.int64), counts


def telling_features(sample: DataFrame, model: np.ndarray, least_texts: int = 5, least_excess: float = 6.0) -> np.ndarray:
    """A weight for each bucket: the log of how much denser it is in toxic texts, or 0 if that may be chance."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total, known = np.zeros((3, BUCKETS), np.int32), {}
        for batch in batches:
            for rows, data, starts in text_slices(batch, "text"):
                toxic = rows.column(1).to_numpy().astype(bool)
                text, bucket, _ = feature_buckets(data, starts, model, known)
                pair, times = np.unique(text * BUCKETS + bucket, return_counts=True)
                text, bucket, times = pair // BUCKETS, pair % BUCKETS, np.minimum(times, 5)
                np.add.at(total[0], bucket[toxic[text]], times[toxic[text]])
                np.add.at(total[1], bucket[~toxic[text]], times[~toxic[text]])
                np.add.at(total[2], bucket[toxic[text]], 1)
        seen = np.flatnonzero(total.any(0))
        yield pa.RecordBatch.from_arrays(
            [pa.array(seen), *[pa.array(x[seen].astype(np.int64)) for x in total]], names=["bucket", "bad", "good", "texts"]
        )

    counted = (
        sample.select("text", "toxic")
        .mapInArrow(count, "bucket long, bad long, good long, texts long")
        .groupBy("bucket")
        .agg(*[F.sum(c).alias(c) for c in ("bad", "good", "texts")])
    )
    totals = counted.agg(F.sum("bad"), F.sum("good")).first()
    weights = np.zeros(BUCKETS, np.float32)
    if not totals[0] or not totals[1]:
        return weights
    share = totals[0] / (totals[0] + totals[1])
    expected = (F.col("bad") + F.col("good")) * share
    excess = (F.col("bad") - expected) / F.sqrt(expected)
    found = counted.filter((F.col("texts") >= least_texts) & (excess > least_excess)).toPandas()
    weights[found["bucket"]] = np.log((found["bad"] + 0.5) / totals[0] / ((found["good"] + 0.5) / totals[1]))
    return weights


def evidence(data: np.ndarray, starts: np.ndarray, model: np.ndarray, weights: np.ndarray, known: dict[tuple[str, bool], str]) -> np.ndarray:
    """What the score is made of, one row per text: a constant, strength and density of telling features, length."""
    text, bucket, counts = feature_buckets(data, starts, model, known)
    w = weights[bucket]
    some = w > 0
    strength = np.bincount(text[some], w[some], len(counts))
    return np.stack([np.ones(len(counts)), np.log1p(strength), np.log1p(1000 * strength / (counts + 10)), np.log1p(counts)], 1)


def fitted(rows: np.ndarray, labels: np.ndarray, ridge: float = 1e-3) -> np.ndarray:
    """Logistic regression by Newton's method; a step that would raise the loss is halved until it lowers it."""

    def loss(beta: np.ndarray) -> float:
        return float(np.logaddexp(0, rows @ beta).sum() - labels @ (rows @ beta) + ridge * beta @ beta / 2)

    beta = np.zeros(rows.shape[1])
    now = loss(beta)
    for _ in range(100):
        p = 1 / (1 + np.exp(-np.clip(rows @ beta, -30, 30)))
        gradient = rows.T @ (labels - p) - ridge * beta
        step = np.linalg.solve((rows * (p * (1 - p))[:, None]).T @ rows + ridge * np.eye(len(beta)), gradient)
        while loss(beta + step) > now and np.abs(step).max() > 1e-9:
            step /= 2
        beta, before, now = beta + step, now, loss(beta + step)
        if before - now <= 1e-9 * abs(before):
            break
    return beta


def toxicity_scores(
    docs: DataFrame,
    labelled: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    score_col: str = "score",
    sample_rows: int = 20_000,
) -> DataFrame:
    """``docs`` with a score from 0 to 1 for each row; the higher, the likelier its text is toxic.

    ``labelled`` has columns ``id`` and ``toxic`` (1 or 0). At most
    ``sample_rows`` of them, chosen by a hash, teach the classifier; equal texts
    teach once. Letter counts come from all of ``docs``. Null and empty texts get
    the score of a text without telling words; without labels, all score 0. The
    score takes the place of a column of its name.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    model = letter_triples(rows)
    ids = labelled.select(F.col("id").alias("known"), F.col("toxic").cast("int").alias("toxic")).dropna()
    ids = ids.orderBy(F.xxhash64("known"), "known").limit(sample_rows)
    sample = (
        rows.join(F.broadcast(ids), F.col("id") == F.col("known"))
        .select("text", "toxic")
        .withColumn("half", F.pmod(F.xxhash64("text"), F.lit(2)))
        .dropDuplicates(["text"])
        .persist()
    )
    weights = telling_features(sample.filter("half = 0"), model)
    plain = spark.sparkContext.broadcast((model, weights))

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            for part, data, starts in text_slices(batch, "text"):
                x = evidence(data, starts, *plain.value, known)
                yield pa.RecordBatch.from_arrays([part.column(1), *map(pa.array, x.T)], names=["toxic", "a", "b", "c", "d"])

    taught = sample.filter("half = 1").select("text", "toxic").mapInArrow(gather, "toxic int, a double, b double, c double, d double").toPandas()
    labels = taught.pop("toxic").to_numpy(float)
    beta = fitted(taught.to_numpy(), labels) if len(set(labels)) == 2 else np.array([-30.0, 0, 0, 0])

    carried = docs.drop(score_col)
    place = carried.columns.index(text_col)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = {}
        for batch in batches:
            name = batch.schema.names[place]
            for part, data, starts in text_slices(batch, name):
                x = evidence(data, starts, *plain.value, known) @ beta
                columns = [*part.columns, pa.array(1 / (1 + np.exp(-np.clip(x, -30, 30))))]
                yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names, score_col])

    return carried.mapInArrow(score, StructType([*carried.schema.fields, StructField(score_col, DoubleType())]))


def is_held_out(doc_id: Column) -> Column:
    """A third of the documents, whose labels are never learned from."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def learned_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The labels that the classifier may learn from."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet").filter(~is_held_out(F.col("doc_id")))
    return labels.select(F.col("doc_id").alias("id"), "toxic")


def document_toxicity(spark: SparkSession, data_dir: str, threshold: float = 0.7) -> DataFrame:
    """Every document's score, and whether it is high enough to call the document toxic."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return toxicity_scores(docs, learned_labels(spark, data_dir)).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
