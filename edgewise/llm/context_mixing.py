"""Language-model scores of whole texts by online logistic context mixing.

Every byte is predicted bit by bit. The last one to five bytes, with the bits already seen, pick a
counter pair each. Their predictions are combined in the logistic domain by weights that are gated by
the bit's position and by the longest context seen before, and an adaptive probability map refines the
result. The bits' costs add up to the text's log-probability, its end included.

The counters cover all training texts and are exact. They are a table of distinct six-byte runs, which
grows with the texts and stays in Spark. Runs that share a context lie in one partition, where each gets its
counters and then its cost. Texts are dealt into groups of bounded bytes, and each group is sent the costs of its
distinct runs in an agreed order, without the runs. Weights and map are fitted online on all training runs, each counted as if its own
occurrence had not been seen: every part of about PART_RUNS runs fits its own, and their means over all parts, by how
often each entry was used, are the model. It stays as it is while texts are scored.

A unigram word model over the same training texts gives a base score. Counts of the most frequent words
go to every task, DICTIONARY of them at most; all other words are joined with their counts.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from edgewise.llm.text import WordHasher, mix, runs
from edgewise.session import Stages, free_shuffles

ORDERS = 5
GROUP_BYTES = 8 << 20
TEXT_RUN_BYTES = 1 << 20
PART_RUNS = 1 << 19
PART_BYTES = 16 << 20
STEP_RUNS = 2000
DICTIONARY = 1 << 18
MAP_STEPS = 33
_U = np.uint64
_PRIOR = 0.05


def byte_runs(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """For each byte and each text's end, the byte and the five before it as one number; and its text."""
    data = np.frombuffer(b"".join(b"\0\0\0\0\0" + t + b"\0" for t in texts), np.uint8).astype(_U)
    keys = data.copy()
    for back in range(1, ORDERS + 1):
        keys[back:] |= data[:-back] << _U(8 * back)
    sizes = np.array([len(t) for t in texts], np.int64) + 1
    owners = np.repeat(np.arange(len(texts)), sizes)
    return keys[np.arange(len(owners)) + ORDERS * (owners + 1)], owners


class RunCounts:
    """How often runs of ``order`` bytes and one more occur, for looking up sums over the last one's leading bits."""

    def __init__(self, keys: np.ndarray, n: np.ndarray, order: int):
        self.mask = _U((1 << 8 * (order + 1)) - 1)
        self.keys, at = np.unique(keys & self.mask, return_inverse=True)
        self.sums = np.concatenate([[0], np.cumsum(np.bincount(at, weights=n, minlength=len(self.keys)))])

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """For each key, the runs in its context whose last byte has the same first 0 to 8 bits."""
        own, at = np.unique(keys & self.mask, return_inverse=True)
        out = np.empty((9, len(own)))
        for bits in range(9):
            low = own >> _U(8 - bits) << _U(8 - bits)
            ends = np.searchsorted(self.keys, low + _U(1 << 8 - bits))
            out[bits] = self.sums[ends] - self.sums[np.searchsorted(self.keys, low)]
        return out[:, at]


def _refine(table: np.ndarray, used: np.ndarray, at: np.ndarray, steps: np.ndarray, n: np.ndarray) -> None:
    """Move each entry that ``at`` names by the mean of its steps, each taken ``n`` times, and note its use."""
    mass = np.bincount(at, weights=n, minlength=len(table))
    for column, values in zip(table.reshape(len(table), -1).T, steps.reshape(len(at), -1).T):
        column += np.bincount(at, weights=n * values, minlength=len(table)) / np.maximum(mass, 1e-9)
    used += mass


class Mixer:
    """Predicts the last byte of each key from its ``counts[order, bits, key]``, as RunCounts gives them."""

    def __init__(self):
        self.weights = np.full((8 * (ORDERS + 1), ORDERS), 0.35)
        steps = 1 / (1 + np.exp(-np.linspace(-8, 8, MAP_STEPS)))
        self.map = np.tile(steps, (256, 1))
        self.n_steps = 0
        self.used = np.zeros(len(self.weights)), np.zeros(self.map.size)

    def _predict(self, keys: np.ndarray, counts: np.ndarray, position: int, unseen: bool) -> tuple[np.ndarray, ...]:
        byte = (keys & _U(255)).astype(np.int64)
        node, bit = 1 << position | byte >> (8 - position), byte >> (7 - position) & 1
        same = counts[:, position + 1]
        other = counts[:, position] - same
        if unseen:
            same = np.maximum(same - 1, 0)
        zeros, ones = np.where(bit == 0, same, other), np.where(bit == 1, same, other)
        inputs = np.clip(np.log((ones + _PRIOR) / (zeros + _PRIOR)), -8, 8)
        gate = position * (ORDERS + 1) + (zeros + ones > 0).sum(axis=0)
        mixed = np.clip(np.einsum("ok,ko->k", inputs, self.weights[gate]), -8, 8)
        step = np.rint((mixed + 8) * (MAP_STEPS - 1) / 16).astype(np.int64)
        return inputs, gate, 1 / (1 + np.exp(-mixed)), node, step, bit

    def fit(self, keys: np.ndarray, counts: np.ndarray, n: np.ndarray) -> None:
        """Refine weights and map online, with all ``n`` occurrences of each run.

        A run is in one step, but one that would be 2 % of a step or more takes an equal part in all of them.
        """
        steps = -(-len(keys) // STEP_RUNS)
        often = n * steps * 50 > n.sum()
        for some in np.array_split(np.flatnonzero(~often), max(steps, 1)):
            some = np.concatenate([some, np.flatnonzero(often)])
            mass = n[some] / np.where(often[some], steps, 1)
            rate = 0.5 / (1 + self.n_steps / 100)
            self.n_steps += 1
            for position in range(8):
                inputs, gate, p, node, step, bit = self._predict(keys[some], counts[:, :, some], position, unseen=True)
                _refine(self.weights, self.used[0], gate, rate * ((bit - p) * inputs).T, mass)
                _refine(self.map.reshape(-1), self.used[1], node * MAP_STEPS + step, 0.05 * (bit - self.map[node, step]), mass)

    def entries(self) -> pa.RecordBatch:
        """``(entry, value, used)`` for all weights and the map."""
        values = np.concatenate([self.weights.reshape(-1), self.map.reshape(-1)])
        used = np.concatenate([np.repeat(self.used[0], ORDERS), self.used[1]])
        return pa.RecordBatch.from_arrays([pa.array(np.arange(len(values))), pa.array(values), pa.array(used)], ["entry", "value", "used"])

    def set_entries(self, entries: np.ndarray, values: np.ndarray) -> None:
        n = self.weights.size
        first = entries < n
        self.weights.reshape(-1)[entries[first]] = values[first]
        self.map.reshape(-1)[entries[~first] - n] = np.clip(values[~first], 1e-5, 1 - 1e-5)

    def costs(self, keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Minus the natural logarithm of each key's last byte's probability."""
        total = np.zeros(len(keys))
        for position in range(8):
            _, _, p, node, step, bit = self._predict(keys, counts, position, unseen=False)
            p = (p + self.map[node, step]) / 2
            total -= np.log(np.where(bit == 1, p, 1 - p))
        return total


def _summed(values: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
    keys, counts = (np.concatenate(x) for x in zip(*values))
    keys, at = np.unique(keys, return_inverse=True)
    return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(np.bincount(at, weights=counts).astype(np.int64))], ["key", "n"])


def _word_counts(texts: DataFrame) -> DataFrame:
    """``(key, n)``: how often each word's hash occurs in ``texts(text)``."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hasher = WordHasher()
        for batch in batches:
            found = []
            for _, run in runs(batch.column("text")):
                found.append(np.unique(hasher(run)[0], return_counts=True))
            if found:
                yield _summed(found)

    return texts.mapInArrow(counted, "key long, n long").groupBy("key").agg(F.sum("n").alias("n"))


def _with_counts(grams: DataFrame, schema: str, make: Callable[[Iterator[tuple[np.ndarray, ...]]], Iterator[pa.RecordBatch]]) -> DataFrame:
    """Apply ``make`` to each part of the distinct runs of ``grams(key, n)``; it gets ``(keys, n, counts)`` piece by piece.

    Runs with the same last three bytes of context lie in one part. Shorter contexts have at most
    2^24 different runs whatever the texts, and go to every task. Parts and the order in them depend on the runs alone.
    """
    short = grams.where("n > 0").groupBy(F.col("key").bitwiseAND((1 << 24) - 1).alias("key")).agg(F.sum("n").alias("n")).toArrow()
    keys, n = short["key"].to_numpy().view(_U), short["n"].to_numpy()
    common = grams.sparkSession.sparkContext.broadcast([RunCounts(keys, n, order) for order in (1, 2)])

    def pieces(keys: np.ndarray, n: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        tables = [*common.value, *(RunCounts(keys, n, order) for order in range(3, ORDERS + 1))]
        order = np.argsort(mix(keys))
        for start in range(0, len(keys), 1 << 15):
            some = order[start : start + (1 << 15)]
            yield keys[some], n[some], np.stack([table(keys[some]) for table in tables])

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [(b.column("key").to_numpy().view(_U), b.column("n").to_numpy()) for b in batches]
        if parts:
            yield from make(pieces(*(np.concatenate(x) for x in zip(*parts))))

    context = F.shiftright(F.col("key").bitwiseAND((1 << 32) - 1), 8)
    return grams.repartition(1 + grams.count() // PART_RUNS, context).mapInArrow(counted, schema)


def train_mixer(grams: DataFrame) -> Mixer:
    """Fit weights and map on all of ``grams(key, n)``. Without training texts, all bytes are alike."""

    def fitted(pieces: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        own = Mixer()
        for keys, n, counts in pieces:
            own.fit(keys, counts, n)
        yield own.entries()

    entries = _with_counts(grams.where("n > 0"), "entry long, value double, used double", fitted).where("used > 0")
    means = entries.groupBy("entry").agg((F.sum(F.col("value") * F.col("used")) / F.sum("used")).alias("value")).toArrow()
    mixer = Mixer()
    mixer.set_entries(means["entry"].to_numpy(), means["value"].to_numpy())
    return mixer


def run_costs(grams: DataFrame, mixer: Mixer) -> DataFrame:
    """``(key, cost)`` for each distinct run of ``grams(key, n)``."""

    def priced(pieces: Iterator[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        for keys, _, counts in pieces:
            yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(mixer.costs(keys, counts))], ["key", "cost"])

    return _with_counts(grams, "key long, cost double", priced)


def _distinct_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int, pa.Array, pa.Array]]:
    """Each group of a batch, its texts' distinct runs, and how often training texts have them."""
    for batch in batches:
        groups, known = batch.column("group").to_numpy(), batch.column("known").to_numpy(zero_copy_only=False)
        for group in np.unique(groups):
            at, parts = np.flatnonzero(groups == group), []
            for start, run in runs(batch.column("text").take(pa.array(at)), TEXT_RUN_BYTES):
                keys, owners = byte_runs([t.lower() for t in run])
                keys, places = np.unique(keys, return_inverse=True)
                parts.append((keys, np.bincount(places, weights=known[at[start + owners]])))
            yield group, *_summed(parts).columns


def _group_runs(texts: DataFrame) -> DataFrame:
    """``(key, n)``: the distinct runs of each group's texts, and how often training texts have them."""

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, keys, n in _distinct_runs(batches):
            yield pa.RecordBatch.from_arrays([keys, n], ["key", "n"])

    return texts.select("group", "known", "text").mapInArrow(found, "key long, n long")


def _dealt(keys: np.ndarray, n_parts: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of each run, and the order of the runs by part. Sorted runs stay sorted within a part."""
    part = (mix(keys) % _U(n_parts)).astype(np.int64)
    return part, np.argsort(part, kind="stable")


def group_costs(texts: DataFrame, costs: DataFrame, n_parts: int) -> DataFrame:
    """``(group, part, costs)``: the costs of each group's distinct runs, in the order of the runs in that part.

    The group knows its runs, so only their costs are sent to it. ``costs`` is ``(key, cost)``.
    """

    def wanted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for group, keys, _ in _distinct_runs(batches):
            keys = keys.to_numpy()
            part, order = _dealt(keys.view(_U), n_parts)
            parts, begins = np.unique(part[order], return_index=True)
            lists = pa.ListArray.from_arrays(pa.array(np.append(begins, len(keys)), pa.int32()), pa.array(keys[order]))
            yield pa.RecordBatch.from_arrays([pa.array(parts), pa.array(np.full(len(parts), group)), lists], ["part", "group", "keys"])

    def numbered(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part, _ = _dealt(batch.column("key").to_numpy().view(_U), n_parts)
            yield pa.RecordBatch.from_arrays([pa.array(part), *batch.columns], ["part", "key", "cost"])

    def priced(wanted: pa.Table, costs: pa.Table) -> pa.Table:
        costs = costs.sort_by("key")
        known, cost = costs["key"].to_numpy(), costs["cost"].to_numpy()
        lists = wanted.sort_by("group")
        groups, begins = np.unique(lists["group"].to_numpy(), return_index=True)
        found = []
        for start, stop in zip(begins, np.append(begins[1:], len(lists))):
            keys = np.unique(pc.list_flatten(lists["keys"].slice(start, stop - start)).to_numpy().view(_U))
            found.append(cost[np.searchsorted(known, keys.view(np.int64))])
        offsets = pa.array(np.cumsum([0, *map(len, found)]), pa.int32())
        values = pa.array(np.concatenate([np.zeros(0), *found]))
        parts = wanted["part"].slice(0, 1).to_numpy().repeat(len(groups))
        return pa.table({"group": groups, "part": parts, "costs": pa.ListArray.from_arrays(offsets, values)})

    lists = texts.select("group", "known", "text").mapInArrow(wanted, "part long, group long, keys array<long>")
    dealt = costs.mapInArrow(numbered, "part long, key long, cost double")
    both = lists.groupBy("part").cogroup(dealt.groupBy("part"))
    return both.applyInArrow(priced, "group long, part long, costs array<double>")


def score_texts(docs: DataFrame, train: Column, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """Add word-model and mixing scores to every row, learned from the rows where ``train`` holds.

    Adds ``n_tokens`` (words and the end), ``n_known`` of them in training texts, ``train_tokens``,
    ``base_score`` and ``score``, both log10 probabilities. A-Z count as small letters. A null text is
    scored as an empty one. ``keep`` names the columns to carry along, by default all; columns of the
    new names are replaced. Rows may repeat and have null keys.
    """
    made = ("n_tokens", "n_known", "train_tokens", "base_score", "score")
    keep = [c for c in (docs.columns if keep is None else keep) if c not in made]
    with Stages(docs.sparkSession, "context-mixing") as stages:
        rows = docs.select(  # the numbers of rows hold from here on
            F.monotonically_increasing_id().alias("row"),
            F.struct(*(docs[f"`{c}`"] for c in keep), F.lit(0).alias("_")).alias("doc"),
            docs[f"`{text}`"].alias("text"),
            F.coalesce(train, F.lit(False)).alias("known"),
        )
        read = stages.save(rows, compression="zstd")
        total = read.agg(F.count("*").alias("n"), F.sum(F.octet_length("text")).alias("size")).first()
        each = max(1, GROUP_BYTES * total["n"] // max(total["size"] or 0, 1))  # rows of a group; they follow each other in a partition
        texts = read.withColumn("group", F.col("row") - F.col("row").bitwiseAND((1 << 33) - 1) % each)
        grams = stages.save(_group_runs(texts).groupBy("key").agg(F.sum("n").alias("n")))
        mixer = train_mixer(grams)
        free_shuffles(docs.sparkSession)
        n_parts = 1 + (total["size"] or 0) // PART_BYTES
        costs = stages.save(group_costs(texts, run_costs(grams, mixer), n_parts))
        stages.drop(grams)
        free_shuffles(docs.sparkSession)
        known = read.where("known").select("text")
        words = stages.save(_word_counts(known))
        n_texts = known.count()
        size = words.agg(F.count("*").alias("distinct"), F.sum("n").alias("n")).first()
        n_train = (size["n"] or 0) + n_texts
        scale = float(np.log10(n_train + 0.5 * (size["distinct"] + (n_texts > 0) + 1)))
        frequent = words.orderBy(F.desc("n"), "key").limit(DICTIONARY).toArrow().sort_by("key")
        tables = docs.sparkSession.sparkContext.broadcast((frequent["key"].to_numpy(), frequent["n"].to_numpy()))

        def scored(own: pa.Table, costs: pa.Table) -> pa.Table:
            keys, counts = tables.value
            logs, hasher, done = np.log10(counts + 0.5), WordHasher(), []
            texts = (run for batch in own.to_batches() for _, run in runs(batch.column("text"), TEXT_RUN_BYTES))
            priced = np.unique(np.concatenate([np.unique(byte_runs([t.lower() for t in run])[0]) for run in texts]))
            price = np.empty(len(priced))
            price[_dealt(priced, n_parts)[1]] = pc.list_flatten(costs.sort_by("part")["costs"]).to_numpy()
            for batch in own.to_batches():
                for start, run in runs(batch.column("text"), TEXT_RUN_BYTES):
                    grams, owners = byte_runs([t.lower() for t in run])
                    cost = np.bincount(owners, weights=price[np.searchsorted(priced, grams)], minlength=len(run))
                    hashes, begins = hasher(run)
                    hashes, owners = hashes.view(np.int64), np.repeat(np.arange(len(run)), np.diff(begins))
                    place = np.minimum(np.searchsorted(keys, hashes), max(len(keys) - 1, 0))
                    found = keys[place] == hashes if len(keys) else np.zeros(len(hashes), bool)
                    base = np.bincount(owners[found], weights=logs[place[found]], minlength=len(run)).astype(float)  # counts of nothing are integers
                    rest = np.concatenate([[0], np.cumsum(np.bincount(owners[~found], minlength=len(run)))])
                    done.append(pa.RecordBatch.from_arrays(
                        [
                            batch.column("row").slice(start, len(run)),
                            batch.column("doc").slice(start, len(run)),
                            pa.array(np.diff(begins)),
                            pa.array(np.bincount(owners[found], minlength=len(run))),
                            pa.array(base, pa.float64()),
                            pa.array(-cost / np.log(10), pa.float64()),
                            pa.ListArray.from_arrays(pa.array(rest, pa.int32()), pa.array(hashes[~found])),
                        ],
                        ["row", "doc", "words", "known", "base", "score", "rest"],
                    ))
            return pa.Table.from_batches(done)

        kinds = {"words": T.LongType(), "known": T.LongType(), "base": T.DoubleType(), "score": T.DoubleType(), "rest": T.ArrayType(T.LongType())}
        out = T.StructType([*read.schema.fields[:2], *(T.StructField(k, v) for k, v in kinds.items())])
        groups = texts.select("group", "row", "doc", "text").groupBy("group").cogroup(costs.groupBy("group"))
        rows = stages.save(groups.applyInArrow(scored, out))
        del groups
        stages.drop(read, costs)
        free_shuffles(docs.sparkSession)
        rare = rows.select("row", F.explode("rest").alias("key")).join(words, "key")
        more = rare.groupBy("row").agg(F.count("*").alias("more_known"), F.sum(F.log10(F.col("n") + 0.5)).alias("more_base"))
        unseen = F.size("rest") - F.coalesce("more_known", F.lit(0))
        base = F.col("base") + F.coalesce("more_base", F.lit(0.0)) + unseen * float(np.log10(0.5)) + float(np.log10(n_texts + 0.5))
        n_tokens = F.col("words") + 1
        scores = rows.join(more, "row", "left").select(
            *(F.col("doc")[c].alias(c) for c in keep),
            n_tokens.alias("n_tokens"),
            (F.col("known") + F.coalesce("more_known", F.lit(0)) + int(n_texts > 0)).alias("n_known"),
            F.lit(n_train).cast("long").alias("train_tokens"),
            (base - n_tokens * scale).alias("base_score"),
            "score",
        )
        return stages.result(scores)


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log-probabilities of every document of ``documents``, learned from four of five folds."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    fold = F.crc32(F.col("doc_id").cast("string")) % 5
    scored = score_texts(docs, fold != 1, keep=["doc_id"])
    return scored.withColumn("held_out", fold == 1).select("doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score")
