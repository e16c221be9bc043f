"""Log-probabilities of texts under a Katz back-off model of word pairs.

Tokens are words and one end after each text; a text begins after an end. The
probability of a word ``s`` after a word ``r`` is

    P(s | r) = d(c) * c(r, s) / c(r)      if the pair was seen c > 0 times
             = a(r) * P(s)                otherwise,

with Good-Turing discounts ``d`` and the back-off weight ``a(r)`` that makes the
probabilities after ``r`` sum to one. Words never seen share, as one word, what
those seen once stand for. Where no pair after ``r`` is discounted, ``c(r)``
counts one more, which is left to the words not seen there; so it does for very
frequent words, whose pairs are counted in several places.

Pairs of all words are counted. Tokens travel in packed form to the group of the
word before them, which writes its part of the table of pair counts and adds up by
document what seen pairs contribute. Where a pair was never seen, the model backs
off to single words, whose counts and weights are joined from their own tables.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pitchside.llm.storage import stored
from pitchside.llm.textbytes import Words, lowered, mixed, text_slices

#: Hash that stands for the end of a text.
END = np.uint64(0x0E4D)
#: Counts above this are not discounted.
LARGEST_DISCOUNTED = 5
#: Tokens of about so many bytes of text meet in one group, and so many of them are counted at once.
GROUP_BYTES, CHUNK_TOKENS = 32 << 20, 1 << 18
#: Counts of so many of the commonest words at most are sent to every worker; those of others are joined.
COMMON_WORDS = 1 << 18
#: The table of pair counts lies in so many folders at most.
FOLDERS = 1024
#: Pairs that begin with a word of so many training tokens are dealt to all groups, however small its share is.
SPREAD_FROM = 1_000_000
#: Kinds of rows that a group returns.
SUMS, UNSEEN_AFTER, UNSEEN_WORD, CONTEXT, FOLLOWER, COUNTS_OF_COUNTS = range(6)


def sentence_tokens(data: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all tokens of a slice, ends included, and where each text's begin."""
    words = Words(lowered(data), starts)
    return np.insert(words.hashes(), words.first[1:], END), words.first + np.arange(len(words.first))


def free_unused() -> None:
    """Give back what Arrow keeps for later; a worker lives on, and keeps what its largest group took."""
    pa.default_memory_pool().release_unused()


def good_turing(counts_of_counts: np.ndarray) -> np.ndarray:
    """Factor for each count up to ``LARGEST_DISCOUNTED``; ``counts_of_counts[c]`` is how many n-grams occur c times.

    Follows Katz: counts above the limit are kept, and all discounts together
    leave what the n-grams seen once stand for. Where the corpus is too small for
    the formula to give a factor between 0 and 1, a half is taken off one.
    """
    k = LARGEST_DISCOUNTED
    n = np.maximum(counts_of_counts[: k + 2].astype(float), 0)
    factors = np.ones(k + 1)
    lost = (k + 1) * n[k + 1] / n[1] if n[1] else 1.0
    for c in range(1, k + 1):
        factor = -1.0
        if n[c] and lost < 1:
            factor = ((c + 1) * n[c + 1] / (c * n[c]) - lost) / (1 - lost)
        factors[c] = factor if 0 < factor < 1 else (c - 0.5) / c
    return factors


def word_counts(docs: DataFrame) -> DataFrame:
    """``(word, c)``: how often each token occurs in ``docs`` (``text``), ends included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for _, data, starts in text_slices(batch, "text"):
                held.append(np.unique(sentence_tokens(data, starts)[0], return_counts=True))
                size += len(held[-1][0])
                if size > 1 << 21:
                    yield _summed(held)
                    held, size = [], 0
        if held:
            yield _summed(held)

    return docs.select("text").mapInArrow(count, "word long, c long").groupBy("word").agg(F.sum("c").alias("c"))


def _summed(held: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    keys, place = np.unique(np.concatenate([x[0] for x in held]), return_inverse=True)
    totals = np.bincount(place, np.concatenate([x[1] for x in held]), len(keys)).astype(np.int64)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(totals)], names=["word", "c"])


class CommonWords:
    """Training counts of the commonest words; any other word has the place -1 among them."""

    def __init__(self, words: np.ndarray, counts: np.ndarray, spread_from: float):
        order = np.argsort(words)
        #: One more entry, for place -1.
        self.words, self.counts = words[order], np.append(counts[order].astype(float), 0)
        #: Words so frequent that the pairs they begin are dealt to all groups.
        self.spread = self.counts >= spread_from

    def places(self, words: np.ndarray) -> np.ndarray:
        if not len(self.words):
            return np.full(len(words), -1)
        place = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        return np.where(self.words[place] == words, place, -1)

    def packed(self, words: np.ndarray, places: np.ndarray) -> bytes:
        """Common words as places in three bytes each; of others the hash follows at the end."""
        return b"".join([places.astype(np.uint16).tobytes(), (places >> 16).astype(np.uint8).tobytes(), words[places < 0].tobytes()])


class PackedWords:
    """Reads what :meth:`CommonWords.packed` wrote, from the first word to the last."""

    def __init__(self, data: pa.Scalar, count: int, common: CommonWords):
        data = data.as_buffer()
        self.low, self.high = np.frombuffer(data, np.uint16, count), np.frombuffer(data, np.int8, count, 2 * count)
        self.rare = np.frombuffer(data, np.uint64, offset=3 * count) if len(data) > 3 * count else np.empty(0, np.uint64)
        self.common, self.at, self.rare_at = common, 0, 0

    def read(self, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The next words and their places."""
        part = slice(self.at, self.at + count)
        places = (self.high[part].astype(np.int64) << 16) + self.low[part]
        rare = np.flatnonzero(places < 0)
        places[rare] = -1
        words = self.common.words[places] if len(self.common.words) else np.empty(count, np.uint64)
        words[rare] = self.rare[self.rare_at : self.rare_at + len(rare)]
        self.at, self.rare_at = self.at + count, self.rare_at + len(rare)
        return words, places


def dealt_pairs(rows: DataFrame, common, groups: int) -> DataFrame:
    """One row per slice and group with the pairs to be counted there, in order of their first words."""
    kind = rows.schema["id"].dataType.simpleString()

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        free_unused()
        for batch in batches:
            for part, data, starts in text_slices(batch, "text"):
                after, first = sentence_tokens(data, starts)
                places = common.value.places(after)
                before, places_before = np.append(END, after[:-1]), np.append(common.value.places(np.array([END])), places[:-1])
                doc = np.repeat(np.arange(len(first) - 1), np.diff(first))
                key = np.where(common.value.spread[places_before], mixed(before + mixed(after)), before)
                group = (key % np.uint64(groups)).astype(np.int32)
                order = np.argsort(before)
                order = order[np.argsort(group[order], kind="stable")]
                ends = np.searchsorted(group[order], np.arange(groups + 1))
                ids, trained = part.column(0), ~part.column(2).to_numpy(zero_copy_only=False)
                for g in np.flatnonzero(np.diff(ends)).tolist():
                    mine = order[ends[g] : ends[g + 1]]
                    used, place = np.unique(doc[mine], return_inverse=True)
                    begin = np.flatnonzero(np.append(True, before[mine][1:] != before[mine][:-1]))
                    firsts = mine[begin]
                    row = {
                        "part": pa.array([g], pa.int32()),
                        "ids": pa.ListArray.from_arrays([0, len(used)], ids.take(pa.array(used))),
                        "trained": pa.array([trained[used].tobytes()]),
                        "before": pa.array([common.value.packed(before[firsts], places_before[firsts])]),
                        "times": pa.array([np.diff(np.append(begin, len(mine))).astype(np.int32).tobytes()]),
                        "after": pa.array([common.value.packed(after[mine], places[mine])]),
                        # Two bytes name a document unless the slice has very many.
                        "docs": pa.array([place.astype(np.uint16 if len(used) <= 1 << 16 else np.uint32).tobytes()]),
                    }
                    yield pa.RecordBatch.from_pydict(row)

    columns = ", ".join(f"{c} binary" for c in ("trained", "before", "times", "after", "docs"))
    return rows.mapInArrow(deal, f"part int, ids array<{kind}>, {columns}")


class DealtSlice:
    """The pairs of one slice that a group got, read in order of their first words."""

    def __init__(self, row: dict, doc_shift: int, common: CommonWords):
        self.times = np.frombuffer(row["times"].as_buffer(), np.int32)
        self.packed, self.common, self.doc_shift = row["before"], common, doc_shift
        tokens, docs = int(self.times.sum()), row["docs"].as_buffer()
        self.after = PackedWords(row["after"], tokens, common)
        self.docs = np.frombuffer(docs, np.uint16 if len(docs) == 2 * tokens else np.uint32)

    def start(self, chunks: int) -> None:
        """From now on, read so many chunks; first words are hashes, so equal ranges of them hold about equally many pairs."""
        words, _ = PackedWords(self.packed, len(self.times), self.common).read(len(self.times))
        bounds = np.array([(1 << 64) * k // chunks for k in range(1, chunks)], np.uint64)
        self.sizes = iter(np.diff([0, *np.searchsorted(words, bounds).tolist(), len(words)]).tolist())
        self.before = PackedWords(self.packed, len(self.times), self.common)

    def read(self) -> tuple[np.ndarray, ...]:
        """The next chunk: first words, their places and times; then second words, their places and documents."""
        begin, after_begin = self.before.at, self.after.at
        before = self.before.read(next(self.sizes))
        times = self.times[begin : self.before.at]
        after = self.after.read(int(times.sum()))
        return *before, times, *after, self.docs[after_begin : self.after.at].astype(np.int64) + self.doc_shift


def counted_pairs(dealt: DataFrame, common, total: int, unseen_share: float) -> DataFrame:
    """Rows of several kinds, ``(kind, part, id, r, s, n, k, b, t, m1 .. m6, followers, times)``.

    ``CONTEXT`` is the table of pair counts, with a row for each first word ``r``:
    the words that follow it in training texts, and how many times each. It also
    has the word's count ``n``, the probability ``t`` of the common ones among its
    followers and how many pairs were seen once, twice and so on; ``k`` is what
    its count has more.

    ``SUMS`` has, for a document, its tokens ``n``, known ones ``k``, the
    single-word score ``b``, the score ``t`` without discounts and back-off
    weights, and how many of its pairs were seen once, twice and so on. The
    others name words to be looked up.
    """
    id_type = dealt.schema["ids"].dataType.elementType.simpleString()
    width = LARGEST_DISCOUNTED + 2
    numbers = ["n", "k", "b", "t", *(f"m{c}" for c in range(1, width))]
    lists = {"followers": pa.int64(), "times": pa.int32()}

    def count(table: pa.Table) -> pa.Table:
        found = pa.Table.from_batches(list(counted(table)))
        free_unused()
        return found

    def counted(table: pa.Table) -> Iterator[pa.RecordBatch]:
        slices, ids, trained, docs, part = [], [], [], 0, None
        for batch in table.to_batches():
            for i in range(len(batch)):
                row = {c: batch.column(c)[i] for c in batch.schema.names}
                slices.append(DealtSlice(row, docs, common.value))
                ids.append(row["ids"].values)
                trained.append(np.frombuffer(row["trained"].as_buffer(), bool))
                docs, part = docs + len(ids[-1]), row["part"].as_py() % FOLDERS
        ids, trained = pa.concat_arrays(ids), np.concatenate(trained)
        sums = np.zeros((len(numbers) - 1, docs))
        of_counts = np.zeros(width - 1)

        def rows(kind: int, id_=None, r=None, s=None, values=(), followers=None) -> pa.RecordBatch:
            size = len(next(x for x in (id_, r, s, *values) if x is not None))
            wordy = [pa.nulls(size, pa.int64()) if x is None else pa.array(x.view(np.int64)) for x in (r, s)]
            filled = [pa.array(np.asarray(x, float)) for x in values]
            filled += [pa.nulls(size, pa.float64())] * (len(numbers) - len(filled))
            named = pa.nulls(size, ids.type) if id_ is None else id_
            listed = followers or [pa.nulls(size, pa.list_(x)) for x in lists.values()]
            places = [pa.array(np.full(size, x, np.int32)) for x in (kind, part)]
            return pa.RecordBatch.from_arrays([*places, named, *wordy, *filled, *listed], names=["kind", "part", "id", "r", "s", *numbers, *lists])

        chunks = sum(len(x.docs) for x in slices) // CHUNK_TOKENS + 1
        for x in slices:
            x.start(chunks)
        for _ in range(chunks):
            read = [x.read() for x in slices]
            before, before_places, times, s, s_places, doc = (np.concatenate(x) for x in zip(*read, strict=True))
            del read
            if not len(s):
                continue
            words, first, of = np.unique(before, return_index=True, return_inverse=True)
            of, own, common_s = np.repeat(of, times), trained[doc], common.value.counts[s_places]
            spread = common.value.spread[before_places[first]]
            count_r = np.where(spread, common.value.counts[before_places[first]], np.bincount(of, own, len(words)))
            _, at, pair = np.unique(mixed(words[of] + mixed(s)), return_index=True, return_inverse=True)
            c = np.bincount(pair, own, len(at)).astype(np.int64)
            # By word: how many of the pairs that it begins were seen once, twice and so on.
            few = (c > 0) & (c <= LARGEST_DISCOUNTED)
            by_word = np.bincount(of[at[few]] * width + c[few], minlength=len(words) * width).reshape(-1, width)
            more = (count_r > 0) & (spread | ~by_word.any(1))
            seen, times_seen, whole = c[pair] > 0, c[pair], count_r[of]
            new = ~seen
            there = common_s[new] > 0
            sums[0] += np.bincount(doc, minlength=docs)
            sums[1] += np.bincount(doc, whole > 0, docs)
            sums[2] += np.bincount(doc, np.log10(whole + 0.1), docs)
            sums[3] += np.bincount(doc[seen], np.log10(times_seen[seen] / (whole + more[of])[seen]), docs)
            sums[3] += np.bincount(doc[new][there], np.log10((1 - unseen_share) * common_s[new][there] / max(total, 1)), docs)
            for k in range(1, width - 1):
                sums[3 + k] += np.bincount(doc[times_seen == k], minlength=docs)
            of_counts += [(c == k).sum() for k in range(1, width)]
            # The pairs seen, in order of their first words.
            pairs = at[c > 0]
            order = np.argsort(of[pairs], kind="stable")
            pairs, c = pairs[order], c[c > 0][order]
            likely = np.bincount(of[pairs], (1 - unseen_share) * common_s[pairs] / max(total, 1), len(words))
            known = count_r > 0
            offsets = pa.array(np.concatenate([[0], np.cumsum(np.bincount(of[pairs], minlength=len(words))[known])]).astype(np.int32))
            followers = [pa.ListArray.from_arrays(offsets, pa.array(x)) for x in (s[pairs].view(np.int64), c.astype(np.int32))]
            context = [x[known] for x in (count_r, more, np.zeros(len(words)), likely, *by_word[:, 1:-1].T)]
            yield rows(CONTEXT, r=words[known], values=context, followers=followers)
            backed = new & (whole > 0)
            yield rows(UNSEEN_AFTER, ids.take(pa.array(doc[backed])), r=words[of[backed]])
            looked = np.flatnonzero(new)[~there]
            yield rows(UNSEEN_WORD, ids.take(pa.array(doc[looked])), s=s[looked])
            # The likelihood of rare followers matters only where a pair was never seen; other groups may have such of spread words.
            needed = spread.copy()
            needed[of[backed]] = True
            rare = pairs[(common_s[pairs] == 0) & needed[of[pairs]]]
            yield rows(FOLLOWER, r=words[of[rare]], s=s[rare])
        yield rows(SUMS, ids, values=sums)
        yield rows(COUNTS_OF_COUNTS, values=[[0.0]] * 4 + [[x] for x in of_counts.tolist()])

    schema = f"kind int, part int, id {id_type}, r long, s long, " + ", ".join(f"{x} double" for x in numbers)
    return dealt.groupBy("part").applyInArrow(count, schema + ", followers array<long>, times array<int>")


def commonest_words(counts: DataFrame, most: int) -> tuple[np.ndarray, np.ndarray]:
    """At most ``most`` words and their counts: those above the least count that leaves no more."""
    same = counts.groupBy("c").agg(F.count("*").alias("n"))
    up_to = same.withColumn("n", F.sum("n").over(Window.orderBy(F.desc("c"))))
    least = up_to.filter(F.col("n") <= most).agg(F.min("c")).first()[0]
    top = counts.filter(F.col("c") >= F.lit(least)).toPandas()
    return top["word"].to_numpy(np.int64).view(np.uint64), top["c"].to_numpy(np.int64)


def scored_texts(
    docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text", min_share: float = 0.001
) -> DataFrame:
    """One row per document: ``(id, n_tokens, n_known, train_tokens, base_score, score)``.

    The model learns from rows where ``held_out`` is false and scores all.
    ``base_score`` is that of single words with 0.1 added to each count. A null
    text has only its end. Pairs that begin with a word of at least ``min_share``
    of the training tokens are counted in several places. Rows must have distinct
    ids: the sums of rows that repeat one are added up. Without any training row,
    every token is unseen and ``score`` equals ``base_score``. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    counts = stored(word_counts(rows.filter(~F.col("held_out"))), "word-counts")
    total, known, once = counts.agg(F.sum("c"), F.count("*"), F.count_if(F.col("c") == 1)).first()
    total = total or 0
    common = CommonWords(*commonest_words(counts, COMMON_WORDS), min(max(2.0, min_share * total), SPREAD_FROM))
    common = spark.sparkContext.broadcast(common)
    unseen_share = min(max(once / total, 1e-9), 0.5) if total else 1.0
    volume = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    groups = int(volume // GROUP_BYTES) + 1
    found = stored(counted_pairs(dealt_pairs(rows, common, groups), common, total, unseen_share), "pair-counts", "kind", "part")

    def of_kind(kind: int) -> DataFrame:
        return found.filter(F.col("kind") == kind)

    few = range(1, LARGEST_DISCOUNTED + 1)
    seen = of_kind(COUNTS_OF_COUNTS).agg(*[F.sum(f"m{c}") for c in range(1, LARGEST_DISCOUNTED + 2)]).first()
    factors = good_turing(np.array([0, *(x or 0 for x in seen)]))
    likely = (1 - unseen_share) * F.col("c") / max(total, 1)
    freed = sum((F.col(f"m{c}") * float(c * (1 - factors[c])) for c in few), F.lit(0.0))
    followers = of_kind(FOLLOWER).select("r", "s").join(counts, F.col("s") == F.col("word"))
    weights = (
        of_kind(CONTEXT)
        .select("r", "n", "k", freed.alias("freed"), F.col("t").alias("p"))
        .unionByName(followers.groupBy("r").agg(F.sum(likely).alias("p")), allowMissingColumns=True)
        .groupBy("r")
        .agg(F.max("n").alias("n"), F.max("k").alias("k"), F.sum("freed").alias("freed"), F.sum("p").alias("p"))
        .select(F.col("r").alias("context"), F.log10((F.col("freed") + F.col("k")) / (F.col("n") + F.col("k")) / (1 - F.col("p"))).alias("t"))
    )
    discounts = sum((F.col(f"m{c}") * float(np.log10(factors[c])) for c in few), F.lit(0.0))
    backed = of_kind(UNSEEN_AFTER).select("id", "r").join(weights, F.col("r") == F.col("context")).select("id", "t")
    single = of_kind(UNSEEN_WORD).select("id", "s").join(counts, F.col("s") == F.col("word"), "left")
    single = single.select("id", F.log10(F.coalesce(likely, F.lit(unseen_share))).alias("t"))
    sums = (
        of_kind(SUMS)
        .select("id", "n", "k", "b", (F.col("t") + discounts).alias("t"))
        .unionByName(backed.unionByName(single), allowMissingColumns=True)
        .groupBy("id")
        .agg(*[F.sum(x).alias(x) for x in "nkbt"])
    )
    base = F.col("b") - F.col("n") * float(np.log10(total + 0.1 * (known + 1)))
    return sums.select(
        F.col("id").alias(id_col),
        F.col("n").cast("long").alias("n_tokens"),
        F.col("k").cast("long").alias("n_known"),
        F.lit(total).cast("long").alias("train_tokens"),
        base.alias("base_score"),
        (F.col("t") if total else base).alias("score"),
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """The model's score of every document beside that of single words; a tenth of the documents is held out."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return scored_texts(docs, held_out).withColumn("held_out", held_out)
