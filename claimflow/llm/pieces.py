"""Pre-tokenization for byte-level BPE: splits text into the pieces within which tokens are merged."""

import re
import sys
from functools import cache

import numpy as np

from claimflow.llm.arrays import is_run_start

_SURROGATES = slice(0xD800, 0xE000)
_BASIC_PLANE_SIZE = 0x10000


def _filter_code_points(code_points: np.ndarray, character_class: str) -> np.ndarray:
    """Return the code points that match ``character_class`` according to the tokenizers library."""
    # Tasks receive the compiled pattern, so only the driver needs to import the library.
    from tokenizers import Regex, normalizers

    normalizer = normalizers.Replace(Regex(f"[^{character_class}]+"), "")
    return np.frombuffer(
        normalizer.normalize_str(code_points.tobytes().decode("utf-32-le")).encode(
            "utf-32-le"
        ),
        "<u4",
    )


def _build_char_class(code_points: np.ndarray) -> str:
    runs = np.split(
        code_points,
        np.flatnonzero(is_run_start(code_points - np.arange(len(code_points))))[1:],
    )
    return "[" + "".join(rf"\U{run[0]:08x}-\U{run[-1]:08x}" for run in runs) + "]"


def _build_run_pattern(code_points: np.ndarray) -> str:
    """Build a regex that matches one or more of the given code points.

    ``re`` uses a bitmap for the Basic Multilingual Plane but checks supplementary ranges one by one, so those
    are guarded by a lookahead.
    """
    bmp_class = _build_char_class(code_points[code_points < _BASIC_PLANE_SIZE])
    supplementary_class = _build_char_class(
        code_points[code_points >= _BASIC_PLANE_SIZE]
    )
    return rf"(?:{bmp_class}++|(?=[\U00010000-\U0010ffff]){supplementary_class})++"


@cache
def piece_pattern() -> re.Pattern:
    """Return a regex that matches English contractions and runs of letters, numbers, other symbols or whitespace.

    The set of letters grows with each Unicode version, and every regex engine ships its own tables. The character
    classes are read from the tokenizers library so that token ids match its output for every character.
    """
    code_points = np.delete(np.arange(sys.maxunicode + 1, dtype="<u4"), _SURROGATES)
    alnum_or_space = _filter_code_points(code_points, r"\p{L}\p{N}\s")
    letters, numbers, spaces = (
        _filter_code_points(alnum_or_space, char_class)
        for char_class in [r"\p{L}", r"\p{N}", r"\s"]
    )
    symbols = np.setdiff1d(code_points, alnum_or_space, assume_unique=True)
    space_class = _build_char_class(spaces)
    run_patterns = "|".join(
        f" ?{_build_run_pattern(category)}" for category in [letters, numbers, symbols]
    )
    return re.compile(
        rf"'s|'t|'re|'ve|'m|'ll|'d|{run_patterns}|{space_class}+(?={space_class}|\Z)|{space_class}+"
    )
