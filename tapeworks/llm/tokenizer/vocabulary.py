"""Load byte-level BPE vocabularies from tiktoken rank files or JSON tokenizer files."""

import base64
import json
import os
from collections.abc import Mapping, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"
DEFAULT_TOKENIZER = "byte_bpe_50k.json"
NO_MERGE = -1


class Vocabulary:
    """A BPE vocabulary: the bytes for each token id, and the merge rules in rank order.

    ``specials`` are special tokens, which encode to a single id wherever they appear in a text.
    """

    def __init__(
        self,
        ids: Mapping[bytes, int],
        merges: Sequence[tuple[bytes, bytes]],
        specials: Mapping[bytes, int] | None = None,
    ):
        self.specials = dict(specials or {})
        id_to_token = {
            token_id: token
            for token, token_id in [*ids.items(), *self.specials.items()]
        }
        self.size = max(id_to_token) + 1
        self.tokens = pa.array(map(id_to_token.get, range(self.size)), pa.binary())
        self.byte_ids = np.array([ids[bytes([byte])] for byte in range(256)], np.int32)

        merge_ids = [
            (ids[left], ids[right], ids[left + right]) for left, right in merges
        ]
        self.lefts, self.rights, self.merged = (
            np.array(merge_ids, np.int32).reshape(-1, 3).T
        )
        ranks = np.arange(len(merges))
        rank_by_id = np.full(self.size, -1)
        rank_by_id[self.merged] = ranks
        if (np.maximum(rank_by_id[self.lefts], rank_by_id[self.rights]) >= ranks).any():
            raise ValueError("a merge comes before the one that makes its parts")

        keys = self._pair_keys(self.lefts, self.rights)
        order = np.argsort(keys)
        self._keys = np.append(keys[order], np.iinfo(np.int64).max)
        self._ranks = np.append(order, NO_MERGE).astype(np.int32)

    def rank_of(self, left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        """Return the merge rank of each pair of token ids, or ``NO_MERGE`` if it has none."""
        keys = self._pair_keys(left_ids, right_ids)
        indices = self._keys.searchsorted(keys)
        return np.where(self._keys[indices] == keys, self._ranks[indices], NO_MERGE)

    @staticmethod
    def _pair_keys(left_ids: np.ndarray, right_ids: np.ndarray) -> np.ndarray:
        return left_ids.astype(np.int64) << 32 | right_ids


def load_vocabulary(
    name: str = DEFAULT_TOKENIZER, folder: str | None = None
) -> Vocabulary:
    """Load a ``.tiktoken`` rank file or a ``.json`` tokenizer from ``folder``.

    ``folder`` defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    path = Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name)
    if path.suffix not in (".tiktoken", ".json"):
        raise ValueError(f"{name} is neither a .tiktoken nor a .json file")
    return (
        _parse_json_vocabulary if path.suffix == ".json" else _parse_tiktoken_vocabulary
    )(path.read_bytes())


@cache
def _parse_tiktoken_vocabulary(content: bytes) -> Vocabulary:
    lines = map(bytes.split, content.strip().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    multibyte_tokens = sorted(
        (token for token in ranks if len(token) > 1), key=ranks.get
    )
    return Vocabulary(
        ranks, [_infer_last_merge(token, ranks) for token in multibyte_tokens]
    )


def _infer_last_merge(token: bytes, ranks: Mapping[bytes, int]) -> tuple[bytes, bytes]:
    """Infer the pair that merges into ``token``, since rank files do not list merges.

    This is the pair that remains after applying all lower-ranked merges to the token's bytes.
    """
    token_rank = ranks[token]
    parts = [token[idx : idx + 1] for idx in range(len(token))]
    while len(parts) > 2:
        pair_ranks = [
            ranks.get(left + right, token_rank) for left, right in zip(parts, parts[1:])
        ]
        idx = pair_ranks.index(min(pair_ranks))
        if pair_ranks[idx] >= token_rank:
            raise ValueError(f"merges in rank order do not lead to the token {token!r}")
        parts[idx] += parts.pop(idx + 1)
    return parts[0], parts[1]


@cache
def _parse_json_vocabulary(content: bytes) -> Vocabulary:
    spec = json.loads(content)
    model = spec["model"]
    pretokenizer = spec["pre_tokenizer"] or {}
    added_tokens = spec["added_tokens"]
    unsupported = [
        spec["normalizer"],
        pretokenizer.get("add_prefix_space"),
        pretokenizer.get("use_regex") is False,
    ]
    unsupported += map(model.get, ("dropout", "ignore_merges", "end_of_word_suffix"))
    unsupported += [
        token[option]
        for token in added_tokens
        for option in ("single_word", "lstrip", "rstrip")
    ]
    if (
        pretokenizer.get("type") != "ByteLevel"
        or "merges" not in model
        or any(unsupported)
    ):
        raise ValueError("only plain byte-level BPE tokenizers are supported")

    unicode_to_byte = _build_unicode_to_byte_map()

    def to_bytes(token: str) -> bytes:
        return token.translate(unicode_to_byte).encode("latin-1")

    pairs = (
        merge.split(" ") if isinstance(merge, str) else merge
        for merge in model["merges"]
    )
    return Vocabulary(
        {to_bytes(token): token_id for token, token_id in model["vocab"].items()},
        [(to_bytes(left), to_bytes(right)) for left, right in pairs],
        {token["content"].encode(): token["id"] for token in added_tokens},
    )


def _build_unicode_to_byte_map() -> dict[int, int]:
    """Map a JSON vocabulary's code points from 256 up back to the space and unprintable bytes."""
    remapped_bytes = [
        byte for byte in range(256) if byte == ord(" ") or not chr(byte).isprintable()
    ]
    return dict(enumerate(remapped_bytes, 256))
