"""Token counts by a tokenizer compiled into a deterministic transducer.

A state holds what can still decide later tokens: each text begun at a token
border that some vocabulary entry continues, with the token before that border
and the count of tokens since. Reading a character leads to one next state and
emits by how many tokens the encoding grew (fewer than before when characters
merge). States are compiled when text first reaches them.

A chunk of text maps the state before it to the state after it and to its count.
Such maps compose, so a text's count is the scan over the maps of its chunks,
and a chunk seen before costs one lookup.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from logtable.llm.merge_rules import MergeRules
from logtable.llm.workers import kept

SPACE = "▁"  # stands for a space in such vocabularies
LONGEST_CHUNK = 256
CACHED_CHUNKS = 500_000


class CountingTransducer:
    """Counts the tokens of a SentencePiece BPE model that leaves text as it is."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        vocabulary = SentencePieceProcessor(model_proto=model)
        order = {vocabulary.id_to_piece(i): -vocabulary.get_score(i) for i in range(vocabulary.vocab_size())
                 if not (vocabulary.is_control(i) or vocabulary.is_unknown(i) or vocabulary.is_byte(i))}
        self.tokens = order
        self.rules = MergeRules(lambda a, b: order.get(a + b))
        self.begun = {t[:n] for t in order for n in range(1, len(t))}
        self.inside = {t[i:i + 2] for t in order for i in range(len(t) - 1)}
        self.forget()

    def forget(self) -> None:
        """Start over with the start state alone; keeps the compiled part bounded."""
        self.states = [(("", "", 0),)]
        self.numbers = {self.states[0]: 0}
        self.steps: list[dict[str, tuple[int, int]]] = [{}]
        self.chunks: list[dict[str, tuple[int, int]]] = [{}]
        self.kept = 0

    def compile(self, number: int, char: str) -> tuple[int, int]:
        """The state after ``char`` and the growth of the count."""
        going, token, gained = [], "", 0
        for begun, before, since in self.states[number]:
            if not begun and before and before[-1] + char not in self.inside:
                before = ""  # nothing merges across this border
            text = begun + char
            if not token and text in self.tokens and self.rules.fits[before, text]:
                token, gained = text, since + 1
            if text in self.begun:
                going.append((text, before, since))
        if not token:  # not in the vocabulary: one token for each byte, and a border on both sides
            state, gained = (("", "", 0),), len(char.encode())
        else:
            state = (*((text, before, since - gained) for text, before, since in going), ("", token, 0))
        return self.number(state), gained

    def number(self, state: tuple) -> int:
        found = self.numbers.get(state)
        if found is None:
            found = self.numbers[state] = len(self.states)
            self.states.append(state)
            self.steps.append({})
            self.chunks.append({})
        return found

    def walk(self, number: int, chunk: str) -> tuple[int, int]:
        """What the chunk's map gives for a state: the state after it and its count."""
        count = 0
        for char in chunk:
            step = self.steps[number].get(char)
            if step is None:
                step = self.steps[number][char] = self.compile(number, char)
            number, gained = step
            count += gained
        return number, count

    def count(self, text: str) -> int:
        """The number of tokens of ``text``."""
        if not text:
            return 0
        if self.kept > CACHED_CHUNKS:
            self.forget()
        chunks = self.chunks
        state, total = self.walk(0, SPACE)
        *words, rest = text.replace(SPACE, " ").split(" ")
        for word in words:  # a chunk is a word and the space after it, which leads to the same state from most words
            step = chunks[state].get(word)
            if step is None:
                if len(word) > LONGEST_CHUNK:
                    step = self.walk(state, word + SPACE)
                else:
                    step = chunks[state][word] = self.walk(state, word + SPACE)
                    self.kept += 1
            state, gained = step
            total += gained
        return total + self.walk(state, rest)[1]


def count_tokens(documents: DataFrame, model: bytes, limit: int) -> DataFrame:
    """Bytes and tokens of each text, and whether it has more tokens than ``limit``.

    Takes doc_id and text (null: empty, no tokens) and ignores other columns.
    Repeated rows stay repeated.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        transducer = kept(CountingTransducer, model)
        for batch in batches:
            texts = [text or "" for text in batch.column(1).to_pylist()]
            counts = list(map(transducer.count, texts))
            yield pa.RecordBatch.from_arrays([
                batch.column(0), pa.array([len(text.encode()) for text in texts], pa.int64()),
                pa.array(counts, pa.int64()), pa.array([n > limit for n in counts])],
                ["doc_id", "n_bytes", "n_tokens", "over_limit"])

    return documents.select("doc_id", "text").mapInArrow(
        run, "doc_id long, n_bytes long, n_tokens long, over_limit boolean")
