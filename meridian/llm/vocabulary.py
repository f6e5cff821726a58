"""A byte-pair vocabulary read from a tokenizer file, and the way it splits text into pieces."""

from __future__ import annotations

import json
import os
import re
from functools import cached_property, lru_cache
from string import ascii_lowercase

from tokenizers import Tokenizer

WORD_BPE = "word_bpe_49k.json"
BYTE_BPE = "byte_bpe_50k.json"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Content of a tokenizer file; the folder defaults to the environment variable TOKENIZER_DIR.

    Jobs read the file once where they start and send its content along, so
    that executors need no copy of it.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class Vocabulary:
    def __init__(self, content: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a worker for each core already
        self.tokenizer = Tokenizer.from_str(content)
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        settings = json.loads(content)
        model = settings["model"]
        self.ids: dict[str, int] = model["vocab"]
        merges = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self.ranks = {pair: rank for rank, pair in enumerate(merges)}
        self.word_end: str = model.get("end_of_word_suffix") or ""
        self.special = {t["content"]: t["id"] for t in settings["added_tokens"]}

        normalizer = settings.get("normalizer") or {}
        self.lowers = any(x.get("type") == "Lowercase" for x in normalizer.get("normalizers", [normalizer]))
        split = settings.get("pre_tokenizer") or {}
        self.drops_space = any(x.get("type") == "Split" and x.get("behavior") == "Removed" and x.get("invert") for x in split.get("pretokenizers", [split]))

    @property
    def size(self) -> int:
        return self.tokenizer.get_vocab_size()

    @cached_property
    def tokens(self) -> list[str]:
        """The string of each id."""
        return [self.tokenizer.id_to_token(k) or "" for k in range(self.size)]

    @cached_property
    def keeps_words(self) -> bool:
        """Whether a run of small ASCII letters is always one piece, which the model gets unchanged."""
        return self.pieces(ascii_lowercase) == [ascii_lowercase] and not any(re.fullmatch("[a-z]+", x) for x in self.special)

    def pieces(self, text: str) -> list[str]:
        """The text's pieces that are encoded each by itself, in the vocabulary's alphabet."""
        normalizer = self.tokenizer.normalizer
        return [piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normalizer.normalize_str(text) if normalizer else text)]


@lru_cache(maxsize=2)
def vocabulary(content: str) -> Vocabulary:
    """The vocabulary of a tokenizer file's content; each Python worker keeps the last two."""
    return Vocabulary(content)
