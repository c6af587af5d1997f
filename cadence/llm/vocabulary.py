"""Public tokeniser vocabularies on executors."""

from __future__ import annotations

import functools
import os
from dataclasses import dataclass


@functools.cache
def _read(path: str) -> bytes:
    with open(path, "rb") as file:
        return file.read()


@dataclass(frozen=True)
class Vocabulary:
    """A vocabulary file that every machine holds under the same path.

    ``folder`` defaults to the environment variable TOKENIZER_DIR.  A Python process reads the
    file once.
    """

    name: str
    folder: str = ""

    def read(self) -> bytes:
        return _read(os.path.join(self.folder or os.environ["TOKENIZER_DIR"], self.name))
