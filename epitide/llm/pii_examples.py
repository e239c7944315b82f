"""Synthetic training data to bootstrap the PII tagger until a team has its own labelled texts.

All names, numbers and addresses are generated from random syllables and digits.
"""

import re
from random import Random

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from epitide.llm.pii import SPANS

# Template syntax: `#` is a digit, `{w}` a word, `{W}` a capitalised word, `{U}` an uppercase word,
# `{I}` an initial, and `{a|b}` a random choice of alternatives.
_MONTH = "{January|February|March|April|May|June|July|August|September|October|November|December}"
_DATES = (
    "19##-0#-1#",
    "0#/1#/19##",
    "1#.0#.19##",
    f"{{#|1#}} {_MONTH} 19##",
    f"{_MONTH} 1#, 19##",
)
_STREET = "{Street|Avenue|Road|Lane|Drive|Boulevard|St|Ave|Rd}"

# Maps each PII kind to its (prefix template, value templates).
_PII_TEMPLATES = {
    "person": (
        "{Mr.|Mrs.|Ms.|Dr.|Prof.|Herr|Frau|Mme|Señora|Dear|Name:|my name is|signed by}",
        ("{W} {W}", "{W} {W}", "{W} {I}. {W}", "{W} {W}-{W}", "{W}"),
    ),
    "address": (
        "{lives at|Address:|ship to|||}",
        (
            f"{{#|##|###|####}} {{W}} {_STREET}",
            f"{{##|###}} {{W}} {{W}} {_STREET}",
            "{#|##} rue {W}",
            "{Calle|Avenida} {W} {#|##}",
            "{W} {Straße|Weg|Platz} {#|##}",
        ),
    ),
    "phone_number": (
        "{call|Tel:|phone|mobile:|||}",
        (
            "(###) 555-####",
            "###-555-####",
            "###.555.####",
            "+1 (###) 555-####",
            "0# ## ## ## ##",
        ),
    ),
    "email_address": (
        "{write to|Email:|contact|||}",
        (
            "{w}@{w}.example",
            "{w}.{w}@{w}.example.org",
            "{w}{.|_|}##@{w}{#|}.example.com",
            "{w} [at] {w} [dot] example",
            "{w}.{w} (at) {w}.example",
            "{w}(at){w}.example",
        ),
    ),
    "national_id": ("{SSN|SSN:|social security number||}", ("9##-##-####",)),
    "birth_date": ("{born|born on|DOB:|date of birth:|geboren am}", _DATES),
}

# Text that resembles PII but is not, or is left to the regex detectors, which validate its digits.
_HARD_NEGATIVES = (
    *_DATES,
    f"{{on|since|updated|am}} {_DATES[0]}",
    f"{{on|since|updated|am}} {_DATES[3]}",
    "{the|by|is|in|} {W} {W}",
    "{the|by|is|in|} {U} {W} {W} {W}",
    *(" ".join(["{W}"] * num_words) for num_words in (4, 8, 20, 40)),
    "{U} {U} {U} {U} {U}",
    "{W}. {W} {W}",
    "{W} {W}, {W} #.#",
    "{W} {#|##|####}",
    "{#|##|####} {W} {W}",
    "{U} {U}-{U} #.#",
    "{#|##|###|####|#####|########|################|#### #### #### ####}",
    "{#.#.#|##.###.#.##|###.##.###.###|#.##.##.###|##:##|19##-20##|978-#-###-#####-#}",
    "{$|}#,###.##",
    '{w} = "{w}#{w}##"',
    "https://{w}.example/{w}",
    "{@|#|-|(|*}{w}",
)
_COMMON_WORDS = (
    "the of and to in is on by at my name number a for de la le et en el der die und am"
)
_SYLLABLES = (
    "an bel cor dé en fa gün hol is jo ka lem mar nor ol pe ri son ta ul ven wi"
)


def generate_synthetic_examples(
    spark: SparkSession, count: int = 4000, seed: int = 0
) -> DataFrame:
    """Generate `count` synthetic sentences (`text`) labelled with their PII `spans`."""
    rng = Random(seed)
    texts, spans = zip(*(_generate_sentence(rng) for _ in range(count)))
    return spark.createDataFrame(
        pa.table({"text": texts, "spans": pa.array(spans, SPANS)})
    )


def _generate_sentence(rng: Random) -> tuple[str, list[tuple[int, int, str]]]:
    text, spans = _generate_filler(rng), []
    for _ in range(rng.randint(0, 2)):
        if rng.random() < 0.5:
            text += _expand_template(rng.choice(_HARD_NEGATIVES), rng)
        else:
            kind = rng.choice(list(_PII_TEMPLATES))
            prefix, templates = _PII_TEMPLATES[kind]
            text += f"{_expand_template(prefix, rng)} ".lstrip()
            value = _expand_template(rng.choice(templates), rng)
            spans.append((len(text), len(text) + len(value), kind))
            text += value
        ends_with_name = spans and spans[-1][1] == len(text) and text[-1].isalpha()
        separators = " {w} ", ", ", ". {W} ", " {w} " if ends_with_name else " "
        text += _expand_template(rng.choice(separators), rng) + _generate_filler(rng)
    if spans and rng.random() < 0.15:
        text = text[: spans[-1][1]]
    return text.rstrip(), spans


def _generate_filler(rng: Random) -> str:
    """Generate filler words. Sentences may be very short, so capitals alone do not signal PII."""
    text, is_sentence_start = "", rng.random() < 0.4
    for _ in range(rng.randint(0, 9)):
        word = rng.choice(
            (_expand_template("{w}", rng), rng.choice(_COMMON_WORDS.split()))
        )
        word = word.title() if is_sentence_start else word
        noise = (
            word.upper(),
            word.title(),
            word + rng.choice("%&*$!") * 2,
            rng.choice("-|/="),
        )
        punctuation = rng.choices(("", ".", ",", "!", "?", ":"), (20, 7, 3, 1, 1, 1))[0]
        text += f"{rng.choice(noise) if rng.random() < 0.1 else word}{punctuation} "
        is_sentence_start = punctuation in (".", "!", "?")
    return text


def _expand_template(template: str, rng: Random) -> str:
    def expand(match: re.Match) -> str:
        word = "".join(rng.choices(_SYLLABLES.split(), k=rng.randint(3, 4)))
        replacements = {
            "w": word,
            "W": word.title(),
            "U": word.upper(),
            "I": word[0].upper(),
        }
        return replacements.get(match[1]) or rng.choice(match[1].split("|"))

    return re.sub(
        "#", lambda _: str(rng.randrange(10)), re.sub(r"\{(.*?)\}", expand, template)
    )
