"""Document log-likelihoods from a small gated recurrent language model.

Words that all training texts together use are counted. The ``FREQUENT`` most common ones are
symbols of their own; rarer words are classed by their ending. The network predicts the next
symbol in two factors: first its class, then, for frequent words, the word within the class.
A rare word's share of its class is its smoothed share of the class's count over the whole
training corpus, so texts with any words have a probability.

The network is fitted by truncated backpropagation. It starts on a sample of about ``sample``
training texts and then learns from all of them in ROUNDS rounds: each task trains a copy on its
own texts, and the mean of the copies goes into the next round. When a text is scored, the state goes
on from window to window until its end.

Words are split at ASCII white space, A-Z in lower case; each text ends with one more token.
Defined results: a null or empty text is only that end token; without training texts every
count is zero; rows that repeat a key each have their row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from league_olap.catalog import scratch
from league_olap.llm.frames import hashed_sample, map_column, ship_modules

#: Words with a symbol of their own, in classes of CLASS_WORDS; the first is the end of a text.
FREQUENT, CLASS_WORDS = 4096, 64
WORD_CLASSES = FREQUENT // CLASS_WORDS
#: Classes of rarer words, by ending.
ENDINGS = 64
CLASSES = WORD_CLASSES + ENDINGS
#: Most common words whose counts every task knows; the counts of others are joined.
KNOWN = 1 << 16
STATE, WINDOW, LANES = 32, 32, 256
END = b""
SEED = 42
#: Symbols of a text that are learned in one go; longer texts are cut, and their parts fill several lanes.
STRETCH = 512
#: Shares of the training texts after which the tasks' networks are averaged.
ROUNDS = 4
#: Symbols that a task trains on at a time, and that make another task worth its copy of the network.
LEARNED = 1 << 19
#: Text bytes scored at a time. A long text takes one lane from start to end, so many others
#: have to be at hand to fill the lanes beside it.
SCORED_BYTES = 16 << 20
#: Steps whose states are scored together.
SCORED_STEPS = 128
#: Rows of logits that stay in a core's cache.
BLOCK = 128
#: Parts in which the weights of all tasks are added up.
WEIGHT_PARTS = 16
#: Texts that are split into words at a time.
PIECE = 1000


def words_of(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All words of the texts in one array, an empty one at each text's end; and where texts start."""
    lines = pc.ascii_trim_whitespace(pc.ascii_lower(pc.fill_null(texts.cast(pa.string()), "")))
    found = pc.ascii_split_whitespace(pc.if_else(pc.equal(lines, ""), "", pc.binary_join_element_wise(lines, "", " ")))
    return found.offsets.to_numpy() - found.offsets[0].as_py(), found.flatten()


def _in_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    """The first column, PIECE rows at a time."""
    for batch in batches:
        for at in range(0, len(batch), PIECE):
            yield batch.column(0).slice(at, PIECE)


def ending(word: bytes) -> int:
    return int.from_bytes(word[-2:], "little") % 251 % ENDINGS


def _endings(words: pa.Array) -> np.ndarray:
    """``ending`` of each of the words, none of them empty."""
    if not len(words):
        return np.zeros(0, np.int32)
    edges = np.frombuffer(words.buffers()[1], np.int32)[words.offset : words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8).astype(np.int32)
    last = data[edges[1:] - 1]
    return np.where(np.diff(edges) > 1, data[edges[1:] - 2] + 256 * last, last) % 251 % ENDINGS


def _in_blocks(weights: np.ndarray, choice: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """BLOCK rows at a time: where they are, room for their logits, and each one's choice in that room, read flat."""
    wide, most = weights.shape[1], min(BLOCK, len(choice))
    room, starts = np.empty((most, wide), weights.dtype), np.arange(0, most * wide, wide)
    for at in range(0, len(choice), BLOCK):
        picked = choice[at : at + BLOCK]
        yield slice(at, at + BLOCK), room[: len(picked)], picked + starts[: len(picked)]


def _chosen(states: np.ndarray, weights: np.ndarray, bias: np.ndarray, choice: np.ndarray) -> np.ndarray:
    """Log of the softmax at each row's choice. Logits are small, so none needs shifting, and
    their bias is a factor of each summand, not added to every logit."""
    factor, out, total = np.exp(bias), np.empty(len(choice), weights.dtype), np.empty(len(choice), weights.dtype)
    for rows, logits, picked in _in_blocks(weights, choice):
        np.matmul(states[rows], weights, out=logits)
        out[rows] = logits.ravel().take(picked)
        np.exp(logits, out=logits)
        np.matmul(logits, factor, out=total[rows])
    out += bias.take(choice)
    out -= np.log(total)
    return out


def _correct(states: np.ndarray, softmax: tuple[np.ndarray, ...], choice: np.ndarray, share: float, back: np.ndarray) -> None:
    """Add to the softmax's gradients, each row's loss counting ``share``, and to ``back`` what the
    states get. ``softmax``: weights, those back to the states, and the bias as a factor, as in
    ``_chosen``; then the gradients of weights and bias, which still lack that factor."""
    weights, to_states, factor, of_weights, of_bias = softmax
    odds = 1 / factor.take(choice)
    for rows, error, picked in _in_blocks(weights, choice):
        given = states[rows]
        np.matmul(given, weights, out=error)
        np.exp(error, out=error)
        total = error @ factor
        error.ravel()[picked] -= total * odds[rows]
        np.divide(share, total, out=total)  # scales the narrow states, not the wide errors
        of_weights += (given * total[:, None]).T @ error
        of_bias += total @ error
        more = error @ to_states
        more *= total[:, None]
        back[rows] += more


def _by_class(target: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Order of the targets by class, those below 0 left out; then their classes, and where each word class starts."""
    group = np.where(target < FREQUENT, target // CLASS_WORDS, target - FREQUENT + WORD_CLASSES).astype(np.int16)
    order = np.argsort(group, kind="stable")[np.count_nonzero(target < 0) :]
    group = group[order].astype(np.int64)
    return order, group, np.searchsorted(group, np.arange(WORD_CLASSES + 1))


def _next_state(given: np.ndarray, u: np.ndarray, b: np.ndarray, state: np.ndarray, gates: np.ndarray, new: np.ndarray) -> np.ndarray:
    """Next state from ``given``, what the symbols add to each gate. Keep, reset and what reset held
    back go into ``gates``, the proposed state into ``new``. ``given``, ``u`` and ``b`` are as
    ``Network.gates`` has them: halved for keep and reset, as a sigmoid is (tanh(x / 2) + 1) / 2."""
    np.matmul(state, u, out=gates)
    both, held = gates[:2], gates[2]
    both += given[:2]
    np.tanh(both, out=both)
    both += 1
    both *= 0.5
    held += b
    np.multiply(gates[1], held, out=new)
    new += given[2]
    np.tanh(new, out=new)
    after = state - new
    after *= gates[0]
    after += new
    return after


def _gate_rows(symbols: np.ndarray) -> np.ndarray:
    """The three rows of each symbol among those of ``Network.gates``, gate before lane."""
    return 3 * symbols[..., None, :] + np.arange(3)[:, None]


@dataclass
class Network:
    """Gated recurrent unit over symbols (frequent words, then endings) with a softmax over
    classes and one over the words of each class. Its parameters, by name: ``x`` a row of gate
    inputs for each symbol, ``u`` and ``b`` from the state to the gates, ``c`` and ``cb`` to
    the classes, ``w`` and ``wb`` to the words of each class."""

    p: dict[str, np.ndarray] = field(default_factory=dict)

    @classmethod
    def fresh(cls, class_share: np.ndarray, word_share: np.ndarray) -> Network:
        """Starts from the corpus's shares of classes, and of words in their classes."""
        r = np.random.default_rng(3)

        def small(*shape: int) -> np.ndarray:
            return (r.normal(size=shape) * 0.1).astype(np.float32)

        return cls({
            "x": small(FREQUENT + ENDINGS, 3 * STATE), "u": small(STATE, 3 * STATE), "b": np.zeros(3 * STATE, np.float32),
            "c": small(STATE, CLASSES), "cb": np.log(class_share).astype(np.float32),
            "w": small(WORD_CLASSES, STATE, CLASS_WORDS), "wb": np.log(word_share).astype(np.float32),
        })

    def gates(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """What symbols add to the gates (keep, reset, new: three rows for each symbol), the weights
        from the state to each gate, and the bias of the last. Keep and reset are halved and hold their bias."""
        x, u, b = (self.p[name] for name in ("x", "u", "b"))
        half = np.repeat(np.array([0.5, 0.5, 1], x.dtype), STATE)
        given = x * half
        given += b * (half % 1)
        return given.reshape(-1, STATE), np.ascontiguousarray(np.moveaxis((u * half).reshape(STATE, 3, STATE), 1, 0)), b[2 * STATE :]

    def step(self, symbol: np.ndarray, state: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Next state after ``symbol``, and the gates and the proposed state on the way."""
        x, u, b = self.gates()
        gates, new = np.empty((3, *state.shape), x.dtype), np.empty(state.shape, x.dtype)
        return _next_state(x.take(_gate_rows(symbol), 0), u, b, state, gates, new), gates, new

    def log_probability(self, states: np.ndarray, target: np.ndarray) -> np.ndarray:
        """Natural log of the probability of each target symbol; 0 for targets below 0."""
        order, group, edges = _by_class(target)
        states, word = states.take(order, 0), target[order].astype(np.int64) % CLASS_WORDS
        found = _chosen(states, self.p["c"], self.p["cb"], group)
        for k in np.flatnonzero(np.diff(edges)):
            rows = slice(edges[k], edges[k + 1])
            found[rows] += _chosen(states[rows], self.p["w"][k], self.p["wb"][k], word[rows])
        out = np.zeros(len(target), np.float32)
        out[order] = found
        return out

    def gradients(self, symbols: np.ndarray, targets: np.ndarray, fresh: np.ndarray, state: np.ndarray) -> tuple[dict, np.ndarray]:
        """Gradients of the mean loss over one window (steps by lanes), and the last state.
        ``fresh`` marks where a text starts and the state is empty. Targets below 0 don't count."""
        (x, u, b), (steps, lanes), rows, starts = self.gates(), symbols.shape, _gate_rows(symbols), fresh.any(axis=1)
        befores, gates = [], np.empty((steps, 3, lanes, STATE), x.dtype)
        states, news = np.empty((2, steps, lanes, STATE), x.dtype)
        for t in range(steps):
            if starts[t]:
                state = np.where(fresh[t][:, None], state.dtype.type(0), state)
            befores.append(state)
            state = states[t] = _next_state(x.take(rows[t], 0), u, b, state, gates[t], news[t])
        g = {name: np.zeros_like(value) for name, value in self.p.items()}
        back = self._learn_targets(states.reshape(-1, STATE), targets.ravel(), g).reshape(states.shape)
        to_state = np.ascontiguousarray(np.moveaxis(self.p["u"].reshape(STATE, 3, STATE), 0, 2))
        later, of_u = np.zeros_like(state), np.zeros_like(u)
        for t in range(steps - 1, -1, -1):  # each gate's gradient takes the gate's place
            (keep, reset, held), new, before, d = gates[t], news[t], befores[t], back[t]
            d += later
            rest, of_keep = 1 - keep, before - new
            new *= new
            np.subtract(1, new, out=new)
            new *= rest
            new *= d
            of_keep *= d
            of_keep *= rest
            d *= keep
            keep *= of_keep
            of_held = new * reset
            held *= of_held
            np.subtract(1, reset, out=reset)
            reset *= held
            held[:] = of_held
            of_u += before.T @ gates[t]
            for part in gates[t] @ to_state:
                d += part
            later = d
            if starts[t]:
                later[fresh[t]] = 0
        g["u"][:] = np.moveaxis(of_u, 0, 1).reshape(STATE, -1)
        g["b"][:] = (np.ones(steps, x.dtype) @ gates.reshape(steps, -1)).reshape(3, lanes, STATE).sum(axis=1).ravel()
        pair = np.result_type(x.dtype, np.complex64)  # numbers are added two at a time, as parts of a complex one
        places, of_x = (symbols.reshape(-1, 1) * (STATE // 2) + np.arange(STATE // 2)).ravel(), np.zeros((3, len(g["x"]), STATE), x.dtype)
        for of_gate, found in zip(of_x, (gates[:, 0], gates[:, 1], news), strict=True):
            np.add.at(of_gate.ravel().view(pair), places, found.ravel().view(pair))
        g["x"].reshape(-1, 3, STATE)[:] = np.moveaxis(of_x, 0, 1)
        return g, state

    def _learn_targets(self, states: np.ndarray, targets: np.ndarray, g: dict[str, np.ndarray]) -> np.ndarray:
        """Put the gradients of both softmaxes into ``g``; returns those of the states."""
        p, (order, group, edges) = self.p, _by_class(targets)
        states, word = states.take(order, 0), targets[order].astype(np.int64) % CLASS_WORDS
        share, back = 1 / max(1, len(order)), np.zeros_like(states)
        classes, words = (
            (p[name], np.ascontiguousarray(np.swapaxes(p[name] * factor[..., None, :], -1, -2)), factor, g[name], g[name + "b"])
            for name, factor in (("c", np.exp(p["cb"])), ("w", np.exp(p["wb"])))
        )
        _correct(states, classes, group, share, back)
        for k in np.flatnonzero(np.diff(edges)):
            rows = slice(edges[k], edges[k + 1])
            _correct(states[rows], tuple(part[k] for part in words), word[rows], share, back[rows])
        for _, _, factor, of_weights, of_bias in (classes, words):
            of_weights *= factor[..., None, :]
            of_bias *= factor
        everywhere = np.zeros((len(targets), STATE), back.dtype)
        everywhere[order] = back
        return everywhere


def in_lanes(texts: list[np.ndarray], lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Texts one after the other in ``lanes`` of about equal length. Returns targets (steps by
    lanes; -1 where a lane is over), the text of each target, and where texts start."""
    loads, rows = np.zeros(lanes, np.int64), [[] for _ in range(lanes)]
    for i in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        lane = int(loads.argmin())
        rows[lane].append(i)
        loads[lane] += len(texts[i])
    shape = (int(loads.max(initial=0)), lanes)
    target, owner, fresh = np.full(shape, -1, np.int32), np.zeros(shape, np.int32), np.zeros(shape, bool)
    for lane, members in enumerate(rows):
        at = 0
        for i in members:
            target[at : at + len(texts[i]), lane] = texts[i]
            owner[at : at + len(texts[i]), lane] = i
            fresh[at, lane] = True
            at += len(texts[i])
    return target, owner, fresh


def _given(target: np.ndarray, fresh: np.ndarray) -> np.ndarray:
    """The symbol before each target; the end symbol before the first of a text."""
    before = np.zeros_like(target)
    before[1:] = np.maximum(target[:-1], 0)
    return np.where(fresh, 0, before)


def in_stretches(texts: list[np.ndarray], lanes: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Targets in lanes as for ``in_lanes``, the symbol before each, and where the state is empty:
    at the start of texts, and of the further parts of long ones."""
    parts = [(t[at : at + STRETCH], t[at - 1] if at else 0) for t in texts for at in range(0, len(t), STRETCH)]
    target, owner, fresh = in_lanes([part for part, _ in parts], min(lanes, max(1, len(parts))))
    given = _given(target, fresh)
    given[fresh] = np.array([before for _, before in parts], np.int32)[owner[fresh]]
    return target, given, fresh


def fit_network(network: Network, texts: list[np.ndarray], passes: int = 3, lanes: int = 64, rate: float = 0.01) -> Network:
    """Adam steps over windows, the state carried on from one to the next. A symbol's row of gate
    inputs, and what Adam remembers of it, moves only in windows that hold the symbol."""
    target, given, fresh = in_stretches(texts, lanes)
    first = {k: np.zeros_like(v) for k, v in network.p.items()}
    second = {k: np.zeros_like(v) for k, v in network.p.items()}
    count, total = 0, passes * -(-len(target) // WINDOW)
    for _ in range(passes):
        state = np.zeros((target.shape[1], STATE), np.float32)
        for at in range(0, len(target), WINDOW):
            part = slice(at, at + WINDOW)
            g, state = network.gradients(given[part], target[part], fresh[part], state)
            count += 1
            used = np.flatnonzero(np.bincount(given[part].ravel()))
            norm = np.sqrt(sum(float(np.vdot(v, v)) for v in g.values()))
            step = rate * (1 - 0.9 * count / total) * np.sqrt(1 - 0.99**count) / (1 - 0.9**count)
            for k, v in g.items():
                rows = used if k == "x" else slice(None)
                v = v[rows] * np.float32(min(1.0, 1.0 / max(norm, 1e-9)))
                mean, spread = first[k][rows], second[k][rows]
                mean += np.float32(0.1) * (v - mean)
                v *= v
                v -= spread
                v *= np.float32(0.01)
                spread += v
                np.sqrt(spread, out=v)
                v += np.float32(1e-6)
                np.divide(mean, v, out=v)
                v *= np.float32(step)
                network.p[k][rows] -= v
                if k == "x":
                    first[k][rows], second[k][rows] = mean, spread
    return network


def log_likelihoods(network: Network, texts: list[np.ndarray]) -> np.ndarray:
    """Natural log of the probability of each whole text's symbols."""
    lanes = int(np.clip(sum(map(len, texts)) // max(map(len, texts)), 1, LANES))
    target, owner, fresh = in_lanes(texts, lanes)
    given, out = _given(target, fresh), np.zeros(len(texts))
    state, (x, u, b), starts = np.zeros((lanes, STATE), np.float32), network.gates(), fresh.any(axis=1)
    gates, new = np.empty((3, lanes, STATE), np.float32), np.empty((lanes, STATE), np.float32)
    for at in range(0, len(target), SCORED_STEPS):
        part = slice(at, at + SCORED_STEPS)
        states, rows = np.empty((*target[part].shape, STATE), np.float32), _gate_rows(given[part])
        for t in range(len(states)):
            if starts[at + t]:
                state[fresh[at + t]] = 0
            state = states[t] = _next_state(x.take(rows[t], 0), u, b, state, gates, new)
        found = network.log_probability(states.reshape(-1, STATE), target[part].ravel())
        out += np.bincount(owner[part].ravel(), found, len(texts))
    return out


def word_counts(texts: DataFrame) -> DataFrame:
    """(word, n) over all rows of (text); the end of texts is the empty word."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in _in_pieces(batches):
            found = pc.value_counts(words_of(piece)[1])
            yield pa.RecordBatch.from_arrays(found.flatten(), ["word", "n"])

    ship_modules(texts.sparkSession.sparkContext)
    return texts.select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


@dataclass(frozen=True)
class LanguageModel:
    """``words``: the KNOWN most common ones with their ``counts``, the end of texts first.
    ``class_mass``: smoothed count of the rare words of each ending."""

    network: Network
    words: list[bytes]
    counts: np.ndarray
    tokens: int
    distinct: int
    class_mass: np.ndarray

    def reader(self):
        """Turns texts into where each starts, symbols, numbers of known words (-1: others), and the others."""
        listed = pa.array(self.words, pa.binary()).cast(pa.string())
        symbol = np.array([i if i < FREQUENT else FREQUENT + ending(w) for i, w in enumerate(self.words)], np.int32)

        def read(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, pa.Array]:
            edges, words = words_of(texts)
            known = pc.fill_null(pc.index_in(words, value_set=listed), -1).to_numpy()
            symbols, others = symbol[known], known < 0
            rare = words.filter(pa.array(others))
            symbols[others] = FREQUENT + _endings(rare)
            return edges, symbols, known, rare

        return read

    def symbols(self):
        """Turns texts into a list of each one's symbols."""
        read = self.reader()

        def split(texts: pa.Array) -> list[np.ndarray]:
            edges, symbols, _, _ = read(texts)
            return np.split(symbols, edges[1:-1])

        return split


def learn_everywhere(model: LanguageModel, texts: DataFrame) -> None:
    """Train the model's network on every row of (key, text), each in one of the rounds. The tasks'
    networks are added up part by part in Spark, so the driver gets one network whatever their number."""
    names = list(model.network.p)
    tasks = max(1, model.tokens // ROUNDS // LEARNED)

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        split, network = model.symbols(), Network({k: v.copy() for k, v in model.network.p.items()})
        held: list[np.ndarray] = []
        filled = total = 0
        for symbols in chain.from_iterable(map(split, _in_pieces(batches))):
            held.append(symbols)
            filled += len(symbols)
            if filled >= LEARNED:
                fit_network(network, held, passes=1, lanes=LANES, rate=0.003)
                total += filled
                held, filled = [], 0
        if held:
            fit_network(network, held, passes=1, lanes=LANES, rate=0.003)
            total += filled
        weights = np.concatenate([network.p[k].ravel() for k in names]).astype(np.float32)
        parts = np.array_split(weights, WEIGHT_PARTS)
        yield pa.RecordBatch.from_arrays(
            [pa.array(range(WEIGHT_PARTS), pa.int32()), pa.array([p.tobytes() for p in parts], pa.binary()), pa.array([total] * WEIGHT_PARTS, pa.int64())],
            ["part", "weights", "n"],
        )

    def weighted(row: Row) -> tuple[int, tuple[np.ndarray, int]]:
        return row["part"], (np.frombuffer(row["weights"], np.float32).astype(np.float64) * row["n"], row["n"])

    ship_modules(texts.sparkSession.sparkContext)
    for part in range(ROUNDS):
        mine = texts.where(F.pmod(F.xxhash64("key", "text"), F.lit(ROUNDS)) == part).select("text").coalesce(tasks)
        learned = mine.mapInArrow(learn, "part int, weights binary, n long").rdd.map(weighted)
        sums = sorted(learned.reduceByKey(lambda a, b: (a[0] + b[0], a[1] + b[1]), WEIGHT_PARTS).collect())
        if sums and sums[0][1][1]:
            mean, at = np.concatenate([total / n for _, (total, n) in sums]), 0
            for k in names:
                old = model.network.p[k]
                model.network.p[k] = mean[at : at + old.size].astype(np.float32).reshape(old.shape)
                at += old.size


def fit(texts: DataFrame, counts: DataFrame, *, sample: int = 600) -> LanguageModel:
    """Fit on rows of (key, text) and their stored ``counts``, starting with about ``sample`` rows."""
    facts = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count(F.lit(1)), F.coalesce(F.sum(F.when(F.col("word") == "", F.col("n"))), F.lit(0))).first()
    top = counts.where("word != ''").orderBy(F.desc("n"), "word").limit(KNOWN - 1).collect()
    words = [END, *(r["word"].encode("utf-8") for r in top)]
    known = np.array([facts[2], *(r["n"] for r in top)], np.float64)
    last = F.substring(F.col("word").cast("binary"), -2, 2)
    low = F.conv(F.hex(F.substring(last, 1, 1)), 16, 10).cast("long")
    high = F.when(F.length(last) > 1, F.conv(F.hex(F.substring(last, 2, 1)), 16, 10).cast("long") * 256).otherwise(0)
    by_ending = counts.where("word != ''").groupBy(((low + high) % 251 % ENDINGS).alias("ending")).agg(F.sum(F.col("n") + 0.5).alias("mass"))
    mass = np.full(ENDINGS, 0.5)
    for r in by_ending.collect():
        mass[r["ending"]] += r["mass"]
    for word, n in zip(words[1:FREQUENT], known[1:FREQUENT], strict=False):
        mass[ending(word)] -= n + 0.5
    frequent = np.zeros(FREQUENT)
    frequent[: min(FREQUENT, len(known))] = known[:FREQUENT]
    frequent = frequent.reshape(WORD_CLASSES, CLASS_WORDS) + 0.01
    share = np.concatenate([frequent.sum(axis=1), mass])
    network = Network.fresh(share / share.sum(), frequent / frequent.sum(axis=1, keepdims=True))
    model = LanguageModel(network, words, known, int(facts[0]), int(facts[1]), mass)
    if facts[2]:
        picked = hashed_sample(texts, min(1.0, sample / facts[2]))
        splitter = model.symbols

        def kernel():
            split = splitter()
            return lambda rows: [pa.array(split(pa.array(rows, pa.string())), pa.list_(pa.int32()))]

        symbols = map_column(picked, "text", kernel, "symbols array<int>", ()).toArrow().column(0)
        fit_network(network, [np.array(s.values) for s in symbols])
        learn_everywhere(model, texts)
    return model


def score(docs: DataFrame, training: Column, *, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, n_tokens, n_known, train_tokens, base_score, score) of every whole text, learned
    from the rows that ``training`` marks. Scores are log10 probabilities: ``base_score`` from
    smoothed word counts alone, ``score`` from the network."""
    spark = docs.sparkSession

    def stored(df: DataFrame, label: str) -> DataFrame:
        path = scratch(spark, label)
        df.write.parquet(path)
        return spark.read.parquet(path)

    texts = docs.where(training).select(F.col(key).alias("key"), F.col(text).alias("text"))
    counts = stored(word_counts(texts), "word-counts")
    model = fit(texts, counts)
    rest = np.log10(model.tokens + 0.5 * (model.distinct + 1))

    def kernel():
        read = model.reader()
        count = np.log10(model.counts + 0.5)
        seen = model.counts > 0
        mass = np.concatenate([np.zeros(FREQUENT), np.log10(model.class_mass)])
        import xxhash

        def run(rows: list) -> list[pa.Array]:
            edges, symbols, known, rare = read(pa.array(rows, pa.string()))
            network = log_likelihoods(model.network, np.split(symbols, edges[1:-1])) / np.log(10)
            listed = known >= 0
            counted = np.where(listed, count[known], 0)
            in_class = np.where(symbols >= FREQUENT, counted, 0) - mass[symbols]

            def by_text(values: np.ndarray) -> np.ndarray:
                return np.add.reduceat(values, edges[:-1])

            hashes = np.fromiter(map(xxhash.xxh64_intdigest, rare.to_pylist(), repeat(SEED)), np.uint64, len(rare)).view(np.int64)
            sizes = np.cumsum([0, *by_text((~listed).astype(np.int32))])
            return [
                pa.array(np.diff(edges), pa.int64()), pa.array(by_text((listed & seen[known]).astype(np.int64))), pa.array(by_text(counted)),
                pa.array(network + by_text(in_class)), pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(hashes)),
            ]

        return run

    added = "n_tokens long, n_known long, counted double, score double, rare array<long>"
    numbered = docs.select(key, text, F.monotonically_increasing_id().alias("_row"))
    scored = stored(map_column(numbered, text, kernel, added, (key, "_row"), chunk_bytes=SCORED_BYTES), "scored")
    rare = (
        scored.select("_row", F.explode("rare").alias("hash"))
        .join(counts.select(F.xxhash64("word").alias("hash"), "n"), "hash", "left")
        .groupBy("_row")
        .agg(F.sum(F.log10(F.coalesce("n", F.lit(0)) + 0.5)).alias("rare_counted"), F.count("n").alias("rare_known"))
    )
    more = F.coalesce("rare_counted", F.lit(0.0))
    return scored.join(rare, "_row", "left").select(
        key, "n_tokens", (F.col("n_known") + F.coalesce("rare_known", F.lit(0))).alias("n_known"), F.lit(model.tokens).cast("long").alias("train_tokens"),
        (F.col("counted") + more - F.col("n_tokens") * float(rest)).alias("base_score"), (F.col("score") + more).alias("score"),
    )
