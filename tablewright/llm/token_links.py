"""How a task lines up two tokenizations of the same texts.

Every byte offset at which a token of either tokenizer ends closes one *link*: the A token and the
B token that cover the bytes just before it. A link holds both ids, and which of the two end there.
The links of a text thus give its tokens, and its *groups*, which close where both end.
"""

from __future__ import annotations

import json
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from sentencepiece import SentencePieceProcessor

from tablewright.llm.tokenizing import (
    FragmentCache,
    fragment_offsets,
    id_lists,
    is_wordwise,
    load_tokenizer,
    plain_ids,
)
from tablewright.llm.words import binary_array, concat_bytes, lengths_to_offsets

A_ENDS, B_ENDS, BOTH_END = 1, 2, 3

_SPACE_MARKER = "▁"
# What follows an id: another of its side, the other side, the next group, or nothing.
_SEPARATORS = (",", "|", ";", "")


class ByteLevelTokenizer:
    """A byte-level ``tokenizers`` file. The strings of its special tokens are plain text."""

    def __init__(self, definition: bytes):
        described = json.loads(definition)
        if (described["decoder"] or {}).get("type") != "ByteLevel":
            raise ValueError(
                "Only a byte-level JSON tokenizer tells the bytes of its tokens"
            )
        tokenizer = load_tokenizer(definition.decode())
        tokenizer.encode_special_tokens = True
        self.encode = partial(plain_ids, tokenizer)
        self.may_cut = np.full((256, 256), is_wordwise(described))

        # A visible byte is written as itself, and the others as the code points from 256 on.
        hidden = [b for b in range(256) if not chr(b).isprintable() or b == ord(" ")]
        byte_of = dict(enumerate(hidden, start=256))
        entries = tokenizer.get_vocab()
        spellings = [b""] * (max(entries.values()) + 1)
        for entry, number in entries.items():
            spellings[number] = entry.translate(byte_of).encode("latin-1", "replace")
        self.spellings = pa.array(spellings, pa.large_binary())


class SentencePieceTokenizer:
    """A SentencePiece model, which puts a space before every text by itself."""

    def __init__(self, definition: bytes):
        self.model = model = SentencePieceProcessor(model_proto=definition)

        def spelling(number: int) -> bytes:
            piece = model.id_to_piece(number)
            if model.is_byte(number):
                return bytes.fromhex(piece[3:-1])
            return piece.replace(_SPACE_MARKER, " ").encode()

        spellings = [spelling(number) for number in range(model.get_piece_size())]
        self.spellings = pa.array(spellings, pa.large_binary())
        # No token can span two bytes that stand side by side in no piece.
        self.may_cut = np.ones((256, 256), bool)
        for left, right in {pair for each in spellings for pair in zip(each, each[1:])}:
            self.may_cut[left, right] = False
        keeps_space = model.normalize("\n a  ") == " \n a  ".replace(" ", _SPACE_MARKER)
        self.takes_fragments = keeps_space and self.may_cut[ord("\n")].all()
        self.may_cut &= self.takes_fragments

    def encode(self, fragments: list[str]) -> list[list[int]]:
        """The ids of fragments that bring their own space, or else of whole texts that do."""
        if not self.takes_fragments:
            return self.model.encode([text[1:] for text in fragments], num_threads=1)
        # A line break in front takes up the added space, and merges with nothing after it.
        n_leading = len(self.model.encode("\n"))
        found = self.model.encode(
            [f"\n{fragment}" for fragment in fragments], num_threads=1
        )
        return [ids[n_leading:] for ids in found]


class Linker:
    """Makes and reads the links of two tokenizers, each given as the bytes of its file."""

    def __init__(self, *definitions: bytes):
        self.a, self.b = (
            (
                ByteLevelTokenizer(each)
                if each.startswith(b"{")
                else SentencePieceTokenizer(each)
            )
            for each in definitions
        )
        self.n_ids = max(len(self.a.spellings), len(self.b.spellings))
        id_type = "<u2" if self.n_ids <= 1 << 16 else "<u4"
        self.link_type = np.dtype([("a", id_type), ("b", id_type), ("ends", "u1")])
        self._remembered = FragmentCache(self._link_fragments)

    def link(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """The packed links of a space and each text; none if it is empty or not spelled exactly."""
        raw, offsets = concat_bytes(texts, before=b" ")
        data = np.frombuffer(raw, np.uint8)
        inner = fragment_offsets(data, offsets)[1:-1]
        is_safe = (self.a.may_cut & self.b.may_cut)[data[inner - 1], data[inner]]
        is_safe[np.searchsorted(inner, offsets[1:-1])] = True
        cuts = np.concatenate([[0], inner[is_safe], [len(raw)]])

        fragments = self._remembered(binary_array(raw, cuts))
        firsts = np.searchsorted(cuts, offsets)
        is_lost = fragments.is_null().to_numpy(zero_copy_only=False)
        is_exact = (np.diff(lengths_to_offsets(is_lost)[firsts]) == 0) & (
            np.diff(offsets) > 1
        )
        packed, bounds = concat_bytes(fragments.fill_null(b""))
        pa.default_memory_pool().release_unused()
        return pc.if_else(is_exact, binary_array(packed, bounds[firsts]), b"")

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """The links of all texts in a row, and the offset of each text among them."""
        raw, offsets = concat_bytes(packed)
        return np.frombuffer(raw, self.link_type), offsets // self.link_type.itemsize

    def groups(self, packed: pa.Array) -> pa.LargeBinaryArray:
        """Each text's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        links, bounds = self.unpack(packed)
        ends = links["ends"].copy()
        of_a = np.flatnonzero(ends != B_ENDS)
        of_b = np.flatnonzero(ends != A_ENDS)
        a_closes = ends[of_a] == BOTH_END
        b_closes = ends[of_b] == BOTH_END
        a_bounds = np.searchsorted(of_a, bounds)
        b_bounds = np.searchsorted(of_b, bounds)
        a_entries = links["a"][of_a].astype(np.int32) * len(_SEPARATORS) + a_closes
        b_entries = links["b"][of_b].astype(np.int32) * len(
            _SEPARATORS
        ) + b_closes * np.int32(2)
        b_entries[np.unique(b_bounds)[1:] - 1] += 1

        sizes = [
            np.diff(np.flatnonzero(closes), prepend=-1)
            for closes in (a_closes, b_closes)
        ]
        is_a = np.repeat(
            np.tile([True, False], len(sizes[0])), np.column_stack(sizes).ravel()
        )
        entries = np.empty(len(is_a), np.int32)
        entries[np.flatnonzero(is_a)], entries[np.flatnonzero(~is_a)] = (
            a_entries,
            b_entries,
        )
        written = pa.LargeListArray.from_arrays(
            a_bounds + b_bounds, self._numerals.take(entries)
        )
        return pc.binary_join(written, pa.scalar(b"", pa.large_binary()))

    @cached_property
    def _numerals(self) -> pa.LargeBinaryArray:
        entries = (
            f"{number}{after}" for number in range(self.n_ids) for after in _SEPARATORS
        )
        return pa.array(entries, pa.large_binary())

    def _link_fragments(self, fragments: pa.LargeBinaryArray) -> pa.LargeBinaryArray:
        """The packed links of each fragment, or null if a tokenizer's tokens do not spell it."""
        tokenizers = {"a": self.a, "b": self.b}
        nothing = pa.scalar(b"", pa.large_binary())
        found = {
            side: id_lists(each.encode, fragments) for side, each in tokenizers.items()
        }
        is_exact = np.ones(len(fragments), bool)
        for side, lists in found.items():
            tokens = tokenizers[side].spellings.take(lists.values)
            spelled = pc.binary_join(
                pa.LargeListArray.from_arrays(lists.offsets, tokens), nothing
            )
            is_exact &= pc.equal(spelled, fragments).to_numpy(zero_copy_only=False)

        ids = {
            side: lists.filter(is_exact).flatten().to_numpy()
            for side, lists in found.items()
        }
        token_ends = {
            side: np.cumsum(pc.binary_length(each.spellings.take(ids[side])).to_numpy())
            for side, each in tokenizers.items()
        }
        offsets = lengths_to_offsets(pc.binary_length(fragments).to_numpy() * is_exact)
        ending = np.zeros(offsets[-1] + 1, np.uint8)
        ending[token_ends["a"]] = A_ENDS
        ending[token_ends["b"]] |= B_ENDS
        stops = np.flatnonzero(ending)
        links = np.empty(len(stops), self.link_type)
        links["ends"] = ending[stops]
        for side in tokenizers:
            links[side] = ids[side][np.searchsorted(token_ends[side], stops)]
        bounds = np.searchsorted(stops, offsets, "right") * self.link_type.itemsize
        return pc.if_else(is_exact, binary_array(links.tobytes(), bounds), None)
