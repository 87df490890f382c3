"""Language identification by compression.

Each language has a dictionary of raw text.  A text is compressed with every
dictionary, and the language whose dictionary leaves the fewest bytes wins.
When the runner-up is almost as small, or another language wins one half of the
text, the decision is marked as rejected.
"""

from __future__ import annotations

import functools
import hashlib

import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

UNDETERMINED = "und"
# A thorough search for matches: quicker ones miss many of the few that short texts have.
SEARCH = zstandard.ZstdCompressionParameters(
    strategy=zstandard.STRATEGY_BTLAZY2, min_match=3, search_log=3, target_length=8, window_log=18, chain_log=17, hash_log=17)
# Parts of a long text that a dictionary learns from.
STRETCHES = 5
# Of held-out texts of 100 letters or more, about 98 in 100 in one language keep this
# distance, and one in ten or fewer of those in two languages or an unknown one.
MARGIN = 0.05
# ASCII bytes other than letters part words.
TO_SPACE = bytes(c if c > 127 or chr(c).isalpha() else 32 for c in range(256))
RESULT = "struct<lang: string, score: double, accepted: boolean>"


def letters(text: str) -> bytes:
    """The words of a text in lower case, without ASCII digits and signs."""
    return b" ".join(text.lower().encode().translate(TO_SPACE).split())


def train(labelled: DataFrame, texts_per_language: int = 100, letters_per_text: int = 1000) -> dict[str, bytes]:
    """A raw-content dictionary for each language of ``labelled`` (text, lang), most frequent first.

    The driver gets a stratified sample of about ``texts_per_language`` texts a
    language.  A text of more than ``letters_per_text`` gives that many in stretches
    from all over it.  Rows without text or language teach nothing.
    """
    rows = labelled.select("text", "lang").dropna()
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    sample = rows.sampleBy("lang", {k: min(1.0, texts_per_language / n) for k, n in counts.items()},
                           seed=7)
    size, free = letters_per_text // STRETCHES, F.char_length("text") - letters_per_text // STRETCHES
    stretches = F.concat_ws(" ", *[F.substring(F.col("text"), (1 + free * i / (STRETCHES - 1)).cast("int"), F.lit(size))
                                   for i in range(STRETCHES)])
    text = F.when(F.char_length("text") > letters_per_text, stretches).otherwise(F.col("text"))
    found: dict[str, set[bytes]] = {k: set() for k in counts}
    for r in sample.select("lang", text.alias("text")).collect():
        found[r["lang"]].add(letters(r["text"]))
    mixed = {k: sorted(v, key=lambda t: hashlib.md5(t).digest()) for k, v in found.items()}
    frequent = sorted(mixed, key=lambda k: (-counts[k], k))
    return {k: b" ".join(mixed[k]) for k in frequent if any(mixed[k])}


@functools.lru_cache(maxsize=4)
def compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    out = []
    for _, content in dictionaries:
        d = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        d.precompute_compress(compression_params=SEARCH)
        out.append(zstandard.ZstdCompressor(compression_params=SEARCH, dict_data=d))
    return out


def sizes_of(data: bytes, dictionaries: tuple) -> list[int]:
    return [len(c.compress(data)) for c in compressors(dictionaries)]


def identify(text: str | None, dictionaries: tuple, margin: float) -> dict:
    if text is None or not dictionaries or next(filter(str.isalpha, text), None) is None:
        return {"lang": UNDETERMINED, "score": 0.0, "accepted": False}
    data = letters(text)
    sizes = sizes_of(data, dictionaries)
    least = min(sizes)
    best = sizes.index(least)
    saves = min(sizes[:best] + sizes[best + 1:], default=least + len(data)) - least
    clear = saves > 0 and saves >= margin * least
    if clear and len(sizes) > 1:
        middle = data.find(b" ", len(data) // 2)
        for half in (data[:middle], data[middle:]) if middle > 0 else ():
            parts = sizes_of(half, dictionaries)
            clear = clear and parts[best] - min(parts) <= margin * min(parts)
    return {"lang": dictionaries[best][0], "score": 1 - 2 ** (-saves / 4), "accepted": clear}


def predict(text: Column, dictionaries: dict[str, bytes], margin: float = MARGIN) -> Column:
    """Language of a text column: a struct of lang, score and accepted.

    ``score`` goes from 0 to 1 with the bytes that the best dictionary saves
    against the second best: half of what is left for every four.  A text is not
    accepted if these are less than a share ``margin`` of its compressed size, or if
    another dictionary saves more than that share of one half of the text.  Texts
    that are null or have no letter get ``und``, score 0, not accepted.  Of
    equal sizes, the language that comes first in ``dictionaries`` wins.
    """
    known = tuple(dictionaries.items())

    @arrow_udf(RESULT)
    def decide(texts: pa.Array) -> pa.Array:
        kind = pa.struct([("lang", pa.string()), ("score", pa.float64()), ("accepted", pa.bool_())])
        return pa.array([identify(t.as_py(), known, margin) for t in texts], kind)

    return decide(text)
