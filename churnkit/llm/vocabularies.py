"""Public tokenizer vocabularies as the operators need them: encoders and each token's bytes."""

from __future__ import annotations

import json
import os

#: How byte-level vocabularies split a text before merging.
BYTE_LEVEL_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_of_symbol() -> dict[str, int]:
    """The byte behind each printable symbol that byte-level vocabularies write it as."""
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    others = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(others)}


def load_tokenizer(content: bytes, plain_specials: bool = False):
    """The ``tokenizers`` object of a JSON file's content, without truncation or padding."""
    import tokenizers

    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_str(content.decode())
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


class ByteLevelVocabulary:
    """A plain byte-level BPE vocabulary, run by tiktoken, which gives the same tokens several times as fast.

    With ``plain_specials`` the strings of special tokens in a text are ordinary text.
    """

    def __init__(self, content: bytes, plain_specials: bool = False):
        import tiktoken

        spec, byte = json.loads(content), byte_of_symbol()
        special = {t["content"]: t["id"] for t in spec["added_tokens"]}
        self.ranks = {bytes(byte[c] for c in token): k for token, k in spec["model"]["vocab"].items() if token not in special}
        self.specials = special
        self._content, self._plain, self._slow = content, plain_specials, None
        self._encoding = tiktoken.Encoding("byte-level", pat_str=BYTE_LEVEL_SPLIT, mergeable_ranks=self.ranks, special_tokens=special)

    @staticmethod
    def reads(content: bytes) -> bool:
        """Whether a JSON file's content is of this plain kind."""
        spec = json.loads(content)
        split = spec.get("pre_tokenizer") or {}
        return (spec.get("normalizer") is None and split.get("type") == "ByteLevel" and not split.get("add_prefix_space")
                and spec["model"]["type"] == "BPE"
                and all(t["special"] and not t["lstrip"] and not t["rstrip"] and not t["single_word"] for t in spec["added_tokens"]))

    def encode(self, text: str) -> list[int]:
        try:
            return self._encoding.encode(text, allowed_special=set() if self._plain else "all", disallowed_special=())
        except ValueError:
            # The matcher runs out of stack on hundreds of thousands of white-space characters or letters in a row.
            self._slow = self._slow or load_tokenizer(self._content, self._plain)
            return self._slow.encode(text, add_special_tokens=False).ids


def read_vocabulary(path: str) -> bytes:
    """A vocabulary file's content; a bare file name lies in the folder ``TOKENIZER_DIR``."""
    with open(path if os.path.dirname(path) else os.path.join(os.environ["TOKENIZER_DIR"], path), "rb") as file:
        return file.read()
