"""Word groups that occur together more often than their parts suggest.

A phrase can only be frequent if its parts are, so each pass over the texts counts only phrases whose parts were
frequent before. What is left goes into double-array tries. Tasks hold a trie and let all positions of a text take
its steps at the same time, word by word; where a phrase ends, its position is counted. The counts of all tasks
are then added up.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tradescope.llm.bit_table import bit_table, may_hold
from tradescope.llm.flat import LOWER, MULTIPLIER, hash_spans, mix, pieces, spans_where
from tradescope.memory import frees_memory
from tradescope.session import stored
from tradescope.sources.tables import read_table

LONGEST = 4
#: Occurrences that a phrase needs, and phrases returned for each language.
LEAST, MOST_SHOWN = 30, 2000
#: A phrase is dropped if a longer one has at least this many hundredths of its occurrences.
COVERED = 80
#: Phrases in one trie, which bounds what is sent to each task. More phrases take more tries, and a pass for each.
TRIE_PHRASES = 1 << 19
NO_LANGUAGE = "und"
PIECE_BYTES = 1 << 19

BREAKS = np.zeros(256, bool)
BREAKS[list(b".,;:!?\n\x0b\x0c\r")] = True
IN_WORD = ~BREAKS
IN_WORD[list(b" \t")] = False


class Words:
    """The words of some texts in order: their bytes, the language's and word's hash, and the stretch they are in."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray):
        self.data = np.frombuffer(data.tobytes().translate(LOWER), np.uint8)
        self.starts, self.ends, counts = spans_where(IN_WORD[self.data], offsets)
        self.rows = np.repeat(np.arange(len(counts)), counts)
        self.keys = mix(hash_spans(self.data, self.starts, self.ends) ^ languages[self.rows])
        # Words are in the same stretch if no mark and no text's end is between them.
        breaks = np.cumsum(BREAKS[self.data], dtype=np.int32)
        self.stretch = (breaks[self.starts] if len(self.starts) else np.zeros(0, np.int32)) + self.rows

    def together(self, n: int) -> np.ndarray:
        """For each word, whether the ``n`` words from it on are in one stretch."""
        return self.stretch[:len(self.stretch) - n + 1] == self.stretch[n - 1:]


def longer(heads: np.ndarray, lasts: np.ndarray) -> np.ndarray:
    """The hash of a phrase from the hash of all but its last word, and the hash of the last."""
    return mix(heads * MULTIPLIER + lasts)


def over_words(docs: DataFrame, work: Callable[[Words, pa.Array], pa.RecordBatch], schema: str) -> DataFrame:
    """Apply ``work`` to the words of about a megabyte of texts at a time; it also gets the rows' languages."""
    @frees_memory
    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            languages = batch.column("lang")
            names = languages.dictionary_encode()
            codes = np.array([hash_spans(np.frombuffer(x.encode() + b" ", np.uint8), np.zeros(1, int), np.full(1, len(x.encode()) + 1))[0]
                              for x in names.dictionary.to_pylist()], np.uint64)[names.indices.to_numpy()]
            for row, data, offsets in pieces(batch.column("text"), PIECE_BYTES):
                rows = slice(row, row + len(offsets) - 1)
                yield work(Words(data, offsets, codes[rows]), languages.slice(row, len(offsets) - 1))

    return docs.select(F.coalesce(F.col("lang").cast("string"), F.lit(NO_LANGUAGE)).alias("lang"),
                       F.col("text").cast("string").alias("text")).mapInArrow(each, schema)


def spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The byte strings [start, end) as an Arrow column of texts."""
    lengths = ends - starts
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    own = data[np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])]
    return pa.Array.from_buffers(pa.string(), len(starts), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(own)])


def count_words(docs: DataFrame) -> DataFrame:
    """lang, word, key (the word's hash) and n, its occurrences."""
    def count(words: Words, languages: pa.Array) -> pa.RecordBatch:
        keys, first, n = np.unique(words.keys, return_index=True, return_counts=True)
        return pa.RecordBatch.from_arrays(
            [languages.take(pa.array(words.rows[first])), spelled(words.data, words.starts[first], words.ends[first]),
             pa.array(keys.view(np.int64)), pa.array(n)], ["lang", "word", "key", "n"])

    return over_words(docs, count, "lang string, word string, key long, n long").groupBy("lang", "word").agg(
        F.first("key").alias("key"), F.sum("n").alias("n"))


def count_longer(docs: DataFrame, sizes: tuple[int, ...], known: np.ndarray, least: int) -> DataFrame:
    """size, head, last, key and n of the phrases of ``sizes`` words that occur at least ``least`` times.

    For pairs, ``known`` is a bit table of the frequent words, for longer phrases one of the frequent pairs: only
    phrases whose words or pairs all may be in it are counted. The key follows from head and last, so it is
    worked out for the frequent phrases only, after the shuffle.
    """
    def count(words: Words, languages: pa.Array) -> pa.RecordBatch:
        part = 1 if sizes == (2,) else 2
        keys = words.keys
        for n in range(2, part + 1):
            keys = longer(keys[:-1], words.keys[n - 1:])
        good = may_hold(known, keys)
        found = []
        for size in range(part + 1, max(sizes) + 1):
            heads, lasts = keys[:-1], words.keys[size - 1:]
            keys = longer(heads, lasts)
            alive = words.together(size)
            for shift in range(size - part + 1):
                alive = alive & good[shift:len(good) - (size - part) + shift]
            at = np.flatnonzero(alive)
            _, first, n = np.unique(keys[at], return_index=True, return_counts=True)
            at = at[first]
            found.append((np.full(len(at), size), heads[at].view(np.int64), lasts[at].view(np.int64), n))
        return pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], ["size", "head", "last", "n"])

    @frees_memory
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            head, last = (batch.column(c).to_numpy().view(np.uint64) for c in ("head", "last"))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(longer(head, last).view(np.int64))],
                                             [*batch.schema.names, "key"])

    frequent = over_words(docs, count, "size long, head long, last long, n long").groupBy("size", "head", "last").agg(
        F.sum("n").alias("n")).where(F.col("n") >= least)
    return frequent.mapInArrow(name, "size long, head long, last long, n long, key long")


def candidate_phrases(docs: DataFrame, words: DataFrame, least: int) -> DataFrame:
    """lang, key, words (their hashes) and phrase of all phrases of 2 to 4 words that can be frequent.

    ``words`` holds the frequent ones. None is missing; hashes that are equal by chance can only add some.
    """
    pairs = stored(count_longer(docs, (2,), bit_table(words, "key"), least), "frequent-pairs")
    more = stored(count_longer(docs, (3, 4), bit_table(pairs, "key"), least), "frequent-phrases")
    heads = words.select("lang", F.col("key").alias("head"), F.array("key").alias("words"), F.col("word").alias("phrase"))
    lasts = words.select(F.col("key").alias("last"), "word")
    out = None
    for size in range(2, LONGEST + 1):
        found = (pairs if size == 2 else more.where(F.col("size") == size)).drop("n")
        heads = stored(found.join(heads, "head").join(lasts, "last").select(
            "lang", F.col("key").alias("head"), F.array_append("words", F.col("last")).alias("words"),
            F.concat_ws(" ", "phrase", "word").alias("phrase")), "phrases")
        out = heads if out is None else out.union(heads)
    return out.withColumnRenamed("head", "key")


class DoubleArrayTrie:
    """Phrases as paths of bytes; state ``s`` goes with byte ``b`` to ``base[s] + b`` if ``check`` there is ``s``.

    Words are numbered in the order of their hashes, and a number takes the same few bytes in each word.
    """

    def __init__(self, phrases: np.ndarray, sizes: np.ndarray):
        """``phrases`` has a row of word hashes for each phrase, of which the first ``sizes`` count."""
        used = np.arange(phrases.shape[1]) < sizes[:, None]
        self.words = np.unique(phrases[used])
        self.width = max(1, (int(len(self.words) - 1).bit_length() + 7) // 8)
        numbers = np.searchsorted(self.words, phrases)
        node, n_nodes = np.zeros(len(phrases), np.int64), 1
        edges = []
        for word in range(phrases.shape[1]):
            here = np.flatnonzero(sizes > word)
            for k in range(self.width):
                step = node[here] * 256 + self.byte(numbers[here, word], k)
                steps, to = np.unique(step, return_inverse=True)
                edges.append(np.stack([steps // 256, steps % 256, n_nodes + np.arange(len(steps))]))
                node[here] = n_nodes + to
                n_nodes += len(steps)
        parents, marks, children = np.concatenate(edges, axis=1) if edges else np.zeros((3, 0), np.int64)
        begins = self.place(parents, marks, n_nodes)
        slots = np.zeros(n_nodes, np.int64)
        slots[children] = begins[parents] + marks
        self.base = np.zeros(int(slots.max()) + 257, np.int32)
        self.base[slots] = begins
        self.check = np.full(len(self.base), -1, np.int32)
        self.check[slots[children]] = slots[parents]
        #: The phrase that ends in each state, or -1.
        self.phrase = np.full(len(self.base), -1, np.int32)
        self.phrase[slots[node]] = np.arange(len(phrases))

    def byte(self, numbers: np.ndarray, k: int) -> np.ndarray:
        return numbers >> 8 * (self.width - 1 - k) & 255

    @staticmethod
    def place(parents: np.ndarray, marks: np.ndarray, n_nodes: int) -> np.ndarray:
        """Where the children of each node begin, so that no two children share a place.

        Nodes with many children get 256 places of their own. All others are put at random places at once;
        those that collide try again, in an array that grows until all have found a place.
        """
        begins = np.zeros(n_nodes, np.int64)
        fanout = np.bincount(parents, minlength=n_nodes)
        large = np.flatnonzero(fanout >= 32)
        begins[large] = 1 + 256 * np.arange(len(large))
        own = fanout[parents] >= 32
        size = 257 + 256 * len(large) + 4 * int((~own).sum())
        taken = np.zeros(size + 256, bool)
        taken[0] = True
        taken[begins[parents[own]] + marks[own]] = True
        random = np.random.default_rng(1)
        left = np.flatnonzero(~own)
        turn = 0
        while len(left):
            turn += 1
            if turn % 64 == 0:
                taken = np.concatenate([taken, np.zeros(size, bool)])
                size *= 2
            waiting = np.unique(parents[left])
            begins[waiting] = random.integers(1, len(taken) - 256, len(waiting))
            slots = begins[parents[left]] + marks[left]
            _, first, count = np.unique(slots, return_index=True, return_counts=True)
            clash = taken[slots]
            alone = np.zeros(len(left), bool)
            alone[first[count == 1]] = True
            failed = np.zeros(n_nodes, bool)
            failed[parents[left[clash | ~alone]]] = True
            again = failed[parents[left]]
            taken[slots[~again]] = True
            left = left[again]
        return begins

    def count(self, words: Words) -> np.ndarray:
        """Occurrences of each phrase among the words."""
        numbers = np.searchsorted(self.words, words.keys)
        known = self.words[np.minimum(numbers, len(self.words) - 1)] == words.keys
        at = np.flatnonzero(known)
        states = np.zeros(len(at), np.int64)
        found = []
        for size in range(1, LONGEST + 1):
            last = at + size - 1
            fits = last < len(known)
            at, states, last = at[fits], states[fits], last[fits]
            fits = known[last] & (words.stretch[at] == words.stretch[last])
            at, states, last = at[fits], states[fits], last[fits]
            for k in range(self.width):
                to = self.base[states] + self.byte(numbers[last], k)
                there = self.check[to] == states
                at, states, last = at[there], to[there], last[there]
            ended = self.phrase[states]
            found.append(ended[ended >= 0])
        return np.bincount(np.concatenate(found), minlength=int(self.phrase.max()) + 1)


def count_phrases(docs: DataFrame, candidates: DataFrame) -> DataFrame:
    """key and n, the exact occurrences of each candidate."""
    tries = 1 + candidates.count() // TRIE_PHRASES
    out = None
    for part in range(tries):
        chosen = candidates.where(F.pmod(F.col("key"), F.lit(tries)) == part).select("key", "words").toArrow()
        if not len(chosen):
            continue
        lists = chosen.column("words").combine_chunks()
        sizes = lists.value_lengths().to_numpy()
        phrases = np.zeros((len(sizes), LONGEST), np.uint64)
        phrases[np.arange(LONGEST) < sizes[:, None]] = lists.flatten().to_numpy().view(np.uint64)
        counted = stored(_counted(docs, DoubleArrayTrie(phrases, sizes), chosen.column("key").to_numpy()), "phrase-counts")
        out = counted if out is None else out.union(counted)
    return candidates.sparkSession.createDataFrame([], "key long, n long") if out is None else out


def _counted(docs: DataFrame, trie: DoubleArrayTrie, keys: np.ndarray) -> DataFrame:
    def count(words: Words, languages: pa.Array) -> pa.RecordBatch:
        n = trie.count(words)
        some = np.flatnonzero(n)
        return pa.RecordBatch.from_arrays([pa.array(keys[some]), pa.array(n[some])], ["key", "n"])

    return over_words(docs, count, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def find_collocations(docs: DataFrame, least: int = LEAST, most: int = MOST_SHOWN) -> DataFrame:
    """The ``most`` best phrases of 2 to 4 words of each language: lang, rank, phrase, a, l, r, n and score.

    Words are runs of characters other than blanks and tabs, with A-Z lower-cased; phrases don't reach over line
    breaks and the marks .,;:!? in a text. ``a`` counts the phrase, ``l`` and ``r`` its two parts, ``n`` all words of the
    language. The score is 2,000,000 a / (l + r), rounded down, at the cut where it is lowest. Phrases need ``least``
    occurrences, and those that mostly occur in one longer phrase are left out. A null text counts as empty, a null
    lang as ``und``; repeated rows count each time, other columns are ignored, and an empty table gives no rows.
    """
    words = stored(count_words(docs), "words")
    totals = words.groupBy("lang").agg(F.sum("n").alias("n"))
    words = stored(words.where(F.col("n") >= least), "frequent-words")
    candidates = stored(candidate_phrases(docs, words, least), "candidates")
    counted = count_phrases(docs, candidates).where(F.col("n") >= least).withColumnRenamed("n", "a")
    phrases = stored(candidates.join(counted, "key").select("lang", F.split("phrase", " ").alias("words"), "a"), "counted")

    def part(first, size):
        return F.array_join(F.slice("words", first, size), " ")

    known = phrases.select("lang", part(F.lit(1), F.size("words")).alias("part"), "a").union(words.select("lang", "word", "n"))
    cuts = phrases.select("lang", "words", "a", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.withColumns({"left": part(F.lit(1), F.col("k")), "right": part(F.col("k") + 1, F.size("words") - F.col("k"))})
    cuts = cuts.join(known.toDF("lang", "left", "l"), ["lang", "left"]).join(known.toDF("lang", "right", "r"), ["lang", "right"])
    score = F.expr("cast(a as decimal(25, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))
    places = F.explode(F.expr("""flatten(transform(sequence(2, size(words) - 1), size -> transform(
        sequence(1, size(words) - size + 1), place -> array_join(slice(words, place, size), ' '))))"""))
    inside = phrases.where(F.size("words") > 2).select("lang", places.alias("phrase"), "a").groupBy("lang", "phrase").agg(
        F.max("a").alias("longer"))
    left = scored.select("lang", F.array_join("words", " ").alias("phrase"), "a", "cut.*").join(inside, ["lang", "phrase"], "left").where(
        F.coalesce(100 * F.col("longer").cast("decimal(25, 0)") < COVERED * F.col("a"), F.lit(True)))
    rank = F.row_number().over(Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase"))
    return left.withColumn("rank", rank).where(F.col("rank") <= most).join(totals, "lang").select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The best collocations of each language of the documents."""
    return find_collocations(read_table(spark, sf_dir, "documents"))
