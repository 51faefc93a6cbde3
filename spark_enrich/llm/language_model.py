"""Log-likelihood of documents under a gated recurrent language model.

The output softmax is factored into classes. For the most frequent words the network first
predicts the class of the next word and then the word among those of its class, both from all
words before it. Every other word belongs to a class of words with the same ending; the network
predicts the class, and within it a word is as likely as its share of the class's occurrences.
Word counts cover every training document and are aggregated by Spark. Frequent words, a
bounded number, go to the tasks as a table; the counts of rarer words are joined on by Spark.

Documents run through the network in parallel lanes, back to back, each from a fresh state
that is carried through the whole text. Training is truncated backpropagation in numpy:
after a start on a bounded sample every task continues on its own share of all training
documents, and the tasks' weights are averaged.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spark_enrich.operators.storage import store

# Counts as a token after the last word; no word contains white space.
END = " "

# Logit of outputs that stand for no word.
NEVER = -30.0

# So many texts are split into tokens at a time, which bounds the memory for them.
TEXTS_AT_ONCE = 1000

# The model's weights travel from the tasks in this many parts.
WEIGHT_PARTS = 64


def tokens_of(text: str | None) -> list[bytes]:
    """Words with A-Z lower-cased, then the end token."""
    return [*(text or "").encode().lower().split(), END.encode()]


def split_tokens(texts: pa.Array) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """The tokens of :func:`tokens_of` for many texts: all in a row, and where each text begins; the last bound is their number."""
    empty, space, end = (pa.scalar(t, pa.large_string()) for t in ("", " ", END))
    # Cast before slicing: Arrow lower-cases a slice that was cast wrongly.
    texts = texts.cast(pa.large_string())
    for at in range(0, len(texts), TEXTS_AT_ONCE):
        some = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts[at : at + TEXTS_AT_ONCE], empty)))
        # White space at the end leaves an empty word after it, which makes room for the end token.
        words = pc.ascii_split_whitespace(pc.if_else(pc.equal(some, empty), some, pc.binary_join_element_wise(some, space, empty)))
        tokens, bounds = words.flatten(), words.offsets.to_numpy() - words.offsets[0].as_py()
        yield pc.if_else(pc.equal(tokens, empty), end, tokens), bounds


def count_tokens(docs: DataFrame, *, flush_at: int = 500_000) -> DataFrame:
    """``token, n`` over column ``text`` of all rows; each task adds up before the shuffle."""

    def added(parts: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(parts).group_by("token", use_threads=False).aggregate([("n", "sum")])
        return pa.table({"token": sums["token"], "n": sums["n_sum"]})

    def partial(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = []
        for batch in batches:
            for tokens, _ in split_tokens(batch["text"]):
                found = tokens.value_counts()
                counts.append(pa.table({"token": found.field("values").cast(pa.string()), "n": found.field("counts")}))
                if sum(map(len, counts)) > flush_at:
                    counts = [added(counts)]
                    if len(counts[0]) > flush_at // 2:
                        yield from counts.pop().to_batches()
        if counts:
            yield from added(counts).to_batches()

    return docs.select("text").mapInArrow(partial, "token string, n long").groupBy("token").agg(F.sum("n").alias("n"))


class Vocabulary:
    """Frequent tokens with their counts, and the symbols that the network reads and predicts.

    The first ``class_words * word_classes`` symbols are the most frequent tokens, in order.
    The others stand for all remaining tokens, by their last two bytes.
    """

    def __init__(self, frequent: pd.DataFrame, word_classes: int, class_words: int, endings: int):
        frequent = frequent.sort_values(["n", "token"], ascending=[False, True])
        tokens, n = [t.encode() for t in frequent["token"]], frequent["n"].to_numpy(float)
        self.words, self.endings = word_classes * class_words, endings
        self.numbers = {t: i for i, t in enumerate(tokens, 1)}
        self.known = pa.array(frequent["token"], pa.large_string())
        self.log_count = np.concatenate([[0.0], np.log10(n + 1)])
        symbols = [i if i < self.words else self.by_ending(t) for i, t in enumerate(tokens)]
        self.symbols = np.array([0, *symbols], np.int32)
        self.word_counts = np.zeros((word_classes, class_words))
        self.word_counts.flat[: len(n)] = n[: self.words]
        # Remaining tokens are smoothed by one, with one more token in each class for all that were never seen.
        self.ending_mass = np.ones(endings)

    def by_ending(self, token: bytes) -> int:
        return self.words + crc32(token[-2:]) % self.endings

    def weigh_endings(self, counts: DataFrame) -> None:
        """Set the mass of each ending from the counts of all tokens, less those predicted as words."""
        ending = F.crc32(F.substring(F.col("token").cast("binary"), -2, 2)) % self.endings
        for row in counts.groupBy(ending.alias("ending")).agg(F.sum(F.col("n") + 1).alias("mass")).collect():
            self.ending_mass[row["ending"]] += row["mass"]
        for token, number in self.numbers.items():
            if number <= self.words:
                self.ending_mass[crc32(token[-2:]) % self.endings] -= self.word_counts.flat[number - 1] + 1

    def encode(self, texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, pa.Array]]:
        """For some texts at a time: bounds of each text, the tokens' numbers (0 for rare ones) and symbols, and places and text of the rare ones."""
        for tokens, bounds in split_tokens(pa.array(texts, pa.large_string(), from_pandas=True)):
            numbers = pc.fill_null(pc.index_in(tokens, self.known), -1).to_numpy() + 1
            symbols, places = self.symbols[numbers], np.flatnonzero(numbers == 0)
            rare = tokens.take(pa.array(places))
            last = pc.binary_slice(rare.cast(pa.large_binary()), -2).dictionary_encode()
            symbols[places] = np.array([self.by_ending(t) for t in last.dictionary.to_pylist()], np.int32)[last.indices.to_numpy()]
            yield bounds, numbers, symbols, places, rare

    def symbols_of(self, texts: pd.Series) -> list[np.ndarray]:
        return [s for bounds, _, symbols, *_ in self.encode(texts) for s in np.split(symbols, bounds[1:-1])]


class Gru:
    """Gated recurrent unit over embedded symbols with a class-factored softmax over the next one."""

    def __init__(self, word_classes: int, class_words: int, endings: int, hidden: int, seed: int):
        rng = np.random.default_rng(seed)
        self.word_classes, self.class_words, self.hidden = word_classes, class_words, hidden
        words, classes = word_classes * class_words, word_classes + endings
        self.start = words + endings
        # Small integers sort fastest.
        self.class_of = np.concatenate([np.arange(words) // class_words, np.arange(word_classes, classes)]).astype(np.min_scalar_type(classes))
        self.shapes = {"e": (self.start + 1, hidden), "x": (hidden, 3 * hidden), "u": (hidden, 2 * hidden), "c": (hidden, hidden),
                       "o": (hidden, classes), "b": (1, classes), "w": (word_classes, hidden, class_words), "v": (word_classes, 1, class_words)}
        scale = {"e": 0.5, "b": 0, "v": 0, "w": 0.02, "o": 0.02}
        self.set(np.concatenate([(rng.normal(size=s) * scale.get(k, 0.3)).ravel() for k, s in self.shapes.items()]))

    def set(self, flat: np.ndarray) -> None:
        """Use these weights; the named arrays are views of them."""
        self.flat, self.w, at = flat.astype(np.float32), {}, 0
        for name, shape in self.shapes.items():
            self.w[name] = self.flat[at : at + np.prod(shape)].reshape(shape)
            at += np.prod(shape)

    def start_from_counts(self, word_counts: np.ndarray, ending_mass: np.ndarray) -> None:
        """Make the untrained network predict every symbol by its frequency."""
        mass = np.concatenate([word_counts.sum(1), ending_mass])
        self.w["b"][0] = np.log(np.maximum(mass / mass.sum(), np.exp(NEVER)))
        self.w["v"][:, 0] = np.log(np.maximum(word_counts / np.maximum(word_counts.sum(1, keepdims=True), 1), np.exp(NEVER)))

    def forward(self, previous: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, tuple]:
        """States after each step, for ``previous`` symbols (steps x lanes); the symbol ``start`` begins a document.

        Inside, lanes are the last axis, so that every operation runs over long rows.
        """
        w, size, state, shape = self.w, self.hidden, state.T, (len(previous), self.hidden, previous.shape[1])
        # A sigmoid is a hyperbolic tangent of half its input.
        half = np.repeat([0.5, 1], [2 * size, size]).astype(state.dtype)
        by_symbol, u_half, c = (w["x"] * half).T @ w["e"].T, 0.5 * w["u"].T, w["c"].T
        fresh = (previous != self.start).astype(state.dtype)
        before, pushed, new, states = (np.empty(shape, state.dtype) for _ in range(4))
        gates = np.empty((shape[0], 2 * size, shape[2]), state.dtype)
        for t, symbols in enumerate(previous):
            inputs, gate = by_symbol.take(symbols, axis=1), gates[t]
            np.multiply(state, fresh[t], out=before[t])
            np.matmul(u_half, before[t], out=gate)
            gate += inputs[: 2 * size]
            np.tanh(gate, out=gate)
            gate *= 0.5
            gate += 0.5
            np.multiply(before[t], gate[size:], out=pushed[t])
            np.matmul(c, pushed[t], out=new[t])
            new[t] += inputs[2 * size :]
            np.tanh(new[t], out=new[t])
            state = np.subtract(before[t], new[t], out=states[t])
            state *= gate[:size]
            state += new[t]
        return states.transpose(0, 2, 1), (before, gates[:, :size], gates[:, size:], pushed, new, fresh)

    def predict(self, states: np.ndarray, following: np.ndarray, weight: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray | None, dict]:
        """Log-probability of every following symbol, one row per state.

        With a ``weight`` for each row, also the gradient of the weighted loss by the states
        and by the output weights.
        """
        w, size, classes = self.w, self.hidden, self.class_of[following]
        # A constant input beside the state takes the biases into the products.
        inputs = np.ones((len(states), size + 1), states.dtype)
        inputs[:, :size] = states
        logs, error = _softmax(inputs @ np.concatenate([w["o"], w["b"]]), classes, weight)
        order = np.argsort(classes, kind="stable")
        bounds = np.searchsorted(classes[order], np.arange(self.word_classes + 1)).tolist()
        order = order[: bounds[-1]]
        parts = [(c, slice(*ends)) for c, ends in enumerate(zip(bounds, bounds[1:])) if ends[0] < ends[1]]
        by_class, within = inputs[order], np.concatenate([w["w"], w["v"]], axis=1)
        scores = np.empty((len(order), self.class_words), states.dtype)
        for c, part in parts:
            np.matmul(by_class[part], within[c], out=scores[part])
        in_class, word_error = _softmax(scores, following[order] % self.class_words, None if weight is None else weight[order])
        logs[order] += in_class
        if weight is None:
            return logs, None, {}
        back, from_words = error @ w["o"].T, np.empty((len(order), size), states.dtype)
        by_output, by_word = inputs.T @ error, np.zeros_like(within)
        for c, part in parts:
            np.matmul(word_error[part], w["w"][c].T, out=from_words[part])
            np.matmul(by_class[part].T, word_error[part], out=by_word[c])
        back[order] += from_words
        return logs, back, {"o": by_output[:size], "b": by_output[size:], "w": by_word[:, :size], "v": by_word[:, size:]}

    def gradient(self, previous, following, used, state) -> tuple[np.ndarray, np.ndarray]:
        """Gradient of the mean loss over a window, and the state after it."""
        w, size = self.w, self.hidden
        states, (before, update, reset, pushed, new, fresh) = self.forward(previous, state)
        weight = (used / max(1, used.sum())).astype(states.dtype).ravel()
        _, from_output, grads = self.predict(states.reshape(-1, size), following.ravel(), weight)
        from_output = np.ascontiguousarray(from_output.reshape(states.shape).transpose(0, 2, 1))
        inputs, back = np.empty((len(previous), 3 * size, previous.shape[1]), states.dtype), np.zeros_like(before[0])
        for t in range(len(previous) - 1, -1, -1):
            back += from_output[t]
            to_update, to_reset, to_new = inputs[t, :size], inputs[t, size : 2 * size], inputs[t, 2 * size :]
            kept = back * update[t]
            np.subtract(before[t], new[t], out=to_update)
            to_update *= kept
            to_update *= 1 - update[t]
            np.multiply(new[t], new[t], out=to_new)
            np.subtract(1, to_new, out=to_new)
            to_new *= back - kept
            carried = w["c"] @ to_new
            carried *= reset[t]
            np.subtract(1, reset[t], out=to_reset)
            to_reset *= before[t]
            to_reset *= carried
            back = w["u"] @ inputs[t, : 2 * size]
            back += kept
            back += carried
            back *= fresh[t]
        by_lane, symbols = inputs.transpose(0, 2, 1), previous.ravel()
        grads["u"] = (before @ by_lane[..., : 2 * size]).sum(0)
        grads["c"] = (pushed @ by_lane[..., 2 * size :]).sum(0)
        inputs = by_lane.reshape(-1, 3 * size)
        grads["x"] = w["e"][symbols].T @ inputs
        order = np.argsort(symbols.astype(np.min_scalar_type(self.start)), kind="stable")
        ordered = symbols[order]
        first = np.flatnonzero(np.diff(ordered, prepend=-1))
        grads["e"] = np.zeros_like(w["e"])
        grads["e"][ordered[first]] = np.add.reduceat((inputs @ w["x"].T)[order], first)
        return np.concatenate([grads[k].ravel() for k in self.shapes]), states[-1]

    def train(self, documents: list[np.ndarray], lanes: int, window: int, rate: float, moments: list | None = None) -> list:
        """One pass over the documents with Adam steps; returns the optimizer's moments."""
        previous, following, used, _ = in_lanes(documents, lanes, self.start)
        m, v, steps = moments or [np.zeros_like(self.flat), np.zeros_like(self.flat), 0]
        state = np.zeros((previous.shape[1], self.hidden), np.float32)
        for t in range(0, len(previous), window):
            part = slice(t, t + window)
            g, state = self.gradient(previous[part], following[part], used[part], state)
            steps += 1
            m += 0.1 * (g - m)
            g *= g
            v += 0.01 * (g - v)
            size = np.sqrt(v / (1 - 0.99**steps))
            size += 1e-6
            self.flat -= rate / (1 - 0.9**steps) * m / size
        return [m, v, steps]

    def log10_likelihoods(self, documents: list[np.ndarray], lanes: int, window: int) -> np.ndarray:
        """Of each document's symbols; the state is carried from its first token to its last."""
        previous, following, used, owner = in_lanes(documents, lanes, self.start)
        state, totals = np.zeros((previous.shape[1], self.hidden), np.float32), np.zeros(len(documents))
        for t in range(0, len(previous), window):
            part = slice(t, t + window)
            states, _ = self.forward(previous[part], state)
            state, counted = states[-1], used[part]
            logs, *_ = self.predict(states[counted], following[part][counted])
            totals += np.bincount(owner[part][counted], weights=logs, minlength=len(documents))
        return totals / np.log(10)


def _softmax(scores: np.ndarray, target: np.ndarray, weight: np.ndarray | None) -> tuple[np.ndarray, np.ndarray | None]:
    """Log-probability of each row's target and, with weights, the gradient of the loss by the scores, which are overwritten."""
    # States lie between -1 and 1, so scores are bounded by the weights and need no shift.
    places = np.arange(len(scores)) * scores.shape[1] + target
    flat = scores.reshape(-1)
    wanted = flat[places]
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], scores.dtype)
    if weight is not None:
        scores *= (weight / total)[:, None]
        flat[places] -= weight
    return wanted - np.log(total), None if weight is None else scores


def in_lanes(documents: list[np.ndarray], lanes: int, start: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Previous symbol, next symbol, whether used, and document number, each steps x lanes.

    Documents are dealt to the least filled lane, longest first, and never cut. Beside a very
    long document fewer lanes are used, so that at most about half of all places stay empty.
    """
    order = sorted(range(len(documents)), key=lambda i: -len(documents[i]))
    needed = -(-sum(map(len, documents)) // max(map(len, documents)))
    filled = [(0, lane) for lane in range(min(lanes, needed))]
    places = []
    for i in order:
        at, lane = heapq.heappop(filled)
        places.append((i, at, lane))
        heapq.heappush(filled, (at + len(documents[i]), lane))
    shape = (max(at for at, _ in filled), len(filled))
    previous, following = np.full(shape, start, np.int32), np.zeros(shape, np.int32)
    used, owner = np.zeros(shape, bool), np.zeros(shape, np.int32)
    for i, at, lane in places:
        symbols, end = documents[i], at + len(documents[i])
        previous[at + 1 : end, lane], following[at:end, lane] = symbols[:-1], symbols
        used[at:end, lane], owner[at:end, lane] = True, i
    return previous, following, used, owner


def log_likelihoods(
    docs: DataFrame,
    learn_from: Column,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    frequent_tokens: int = 100_000,
    word_classes: int = 32,
    class_words: int = 64,
    endings: int = 64,
    hidden: int = 16,
    lanes: int = 256,
    window: int = 16,
    warm_up_documents: int = 1000,
    warm_up_characters: int = 20_000,
    rate: float = 0.01,
    seed: int = 3,
) -> DataFrame:
    """``id, n_tokens, n_known, train_tokens, base_score, score`` for every row of ``docs``.

    ``learn_from`` is a condition on column ``id``; only rows that meet it are counted and
    trained on. ``base_score`` is the log10 probability by smoothed word frequency alone,
    ``score`` that of the recurrent model. A null or empty text is the end token alone.
    Without training rows all tokens are unknown, and both scores are 0.

    Training starts on ``warm_up_documents`` texts of at most ``warm_up_characters``, chosen by
    a hash, and goes on with all training rows. ``word_classes * class_words`` words are
    predicted one by one, all others by their ending and frequency.
    """
    chosen = docs.select(F.col(f"`{id_col}`").alias("id"), F.col(f"`{text_col}`").alias("text"))
    training = chosen.where(learn_from)
    counts = store(count_tokens(training), "token-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    vocabulary = Vocabulary(_most_frequent(counts, frequent_tokens), word_classes, class_words, endings)
    vocabulary.weigh_endings(counts)
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def new_model() -> Gru:
        return Gru(word_classes, class_words, endings, hidden, seed)

    model = new_model()
    model.start_from_counts(vocabulary.word_counts, vocabulary.ending_mass)
    short = training.where(F.coalesce(F.length("text"), F.lit(0)) <= warm_up_characters)
    first = short.select("text").orderBy(F.xxhash64("text"), "text").limit(warm_up_documents).toPandas()
    if total:
        documents, moments = vocabulary.symbols_of(first["text"]), None
        for _ in range(3 if documents else 0):
            moments = model.train(documents, 64, window, rate, moments)

        def continue_training(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            own, moments = new_model(), None
            own.set(start)
            weight = 0
            for batch in batches:
                if len(batch):
                    moments = own.train(shared.value.symbols_of(batch["text"]), lanes, window, rate / 5, moments)
                    weight += len(batch)
            if weight:
                parts = np.array_split(np.append(own.flat.astype(float) * weight, weight), WEIGHT_PARTS)
                yield pd.DataFrame({"part": range(WEIGHT_PARTS), "weights": parts})

        start = model.flat.copy()
        sums = _summed(training.select("text").mapInPandas(continue_training, "part int, weights array<double>"))
        model.set(sums[:-1] / sums[-1])
    trained = model.flat

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, own = shared.value, new_model()
        own.set(trained)
        log_mass = np.concatenate([np.zeros(known.words), np.log10(known.ending_mass)])
        for batch in batches:
            if not len(batch):
                continue
            documents, rare, sums = [], [], []
            for bounds, numbers, symbols, places, words in known.encode(batch["text"]):
                words = words.to_numpy(zero_copy_only=False).tolist()
                log_counts = known.log_count[numbers]
                in_class = np.where(symbols >= known.words, log_counts - log_mass[symbols], 0)
                sums.append(np.add.reduceat([np.ones(len(numbers)), numbers > 0, log_counts, in_class], bounds[:-1], axis=1))
                documents += np.split(symbols, bounds[1:-1])
                ends = np.searchsorted(places, bounds).tolist()
                rare += [Counter(words[first:last]) for first, last in zip(ends, ends[1:])]
            n_tokens, n_frequent, log_counts, in_class = np.concatenate(sums, axis=1)
            yield pd.DataFrame({
                "id": batch["id"],
                "n_tokens": n_tokens.astype(int),
                "n_frequent": n_frequent.astype(int),
                "log_counts": log_counts,
                "log_model": own.log10_likelihoods(documents, lanes, window) + in_class,
                "rare": [list(r) for r in rare],
                "times": [list(r.values()) for r in rare],
            })

    # Ids are text inside the tasks: pandas would turn a whole column with one null into inexact floats.
    id_type = chosen.schema["id"].dataType
    scored = chosen.withColumn("id", F.col("id").cast("string")).mapInPandas(
        score, "id string, n_tokens long, n_frequent long, log_counts double, log_model double, rare array<string>, times array<long>")
    scored = store(scored.select("*", F.monotonically_increasing_id().alias("row")).withColumn("id", F.col("id").cast(id_type)), "scored-documents")
    rare = scored.select("row", F.explode(F.arrays_zip("rare", "times")).alias("r")).select("row", "r.rare", "r.times")
    found = rare.join(counts, rare["rare"] == counts["token"]).groupBy("row").agg(
        F.sum("times").alias("n_rare"), F.sum(F.col("times") * F.log10(F.col("n") + 1)).alias("log_rare"))
    joined = scored.drop("rare", "times").join(found, "row", "left").fillna(0, ["n_rare", "log_rare"])
    return joined.select(
        "id", "n_tokens", (F.col("n_frequent") + F.col("n_rare")).alias("n_known"), F.lit(total).cast("long").alias("train_tokens"),
        (F.col("log_counts") + F.col("log_rare") - F.col("n_tokens") * float(np.log10(total + distinct + 1))).alias("base_score"),
        (F.col("log_model") + F.col("log_rare") if total else F.lit(0.0)).alias("score"))


def _summed(parts: DataFrame) -> np.ndarray:
    """The sum of the tasks' weights, added up part by part so that no task receives all of them."""

    def add(rows: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame({"part": rows["part"][:1], "weights": [rows["weights"].sum()]})

    summed = parts.groupBy("part").applyInPandas(add, "part int, weights array<double>").toPandas()
    return np.concatenate(summed.sort_values("part")["weights"].to_list())


def _most_frequent(counts: DataFrame, most: int) -> pd.DataFrame:
    """The tokens above the smallest count that at most ``most`` tokens reach; needs no sort of the vocabulary."""
    steps = counts.groupBy(F.floor(F.log2("n") * 8).alias("step")).agg(F.count("*").alias("tokens"), F.min("n").alias("n"))
    least = reduce(lambda found, s: (found[0] + s["tokens"], s["n"] if found[0] + s["tokens"] <= most else found[1]),
                   sorted(steps.collect(), key=lambda s: -s["step"]), (0, None))[1]
    return counts.where(F.col("n") >= (least or 1 << 62)).toPandas()
