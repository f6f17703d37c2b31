"""Generate synthetic training sentences for the PII detector, for users without labeled data.

All names, numbers and keys are randomly generated. Each sentence contains one value surrounded by
filler words, often preceded by a context phrase. Some values are PII; the rest are hard negatives
such as order numbers, dates and checksums.

Template placeholders: ``#`` is a digit, ``~`` a hex digit, ``%`` an uppercase letter or digit,
``*`` any letter or digit, and ``&`` a word.
"""

import json
import re
import string
from dataclasses import dataclass
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import from_json, inline, lit

NUM_SENTENCES = 4000

_ALPHABETS = {
    "#": string.digits,
    "~": "0123456789abcdef",
    "%": string.ascii_uppercase + "234567",
    "*": string.ascii_letters + string.digits,
}
_SYLLABLES = "an ber co da el fin gu ha is jo lu ma ne or pe ri sa un vi wo".split()


@dataclass(frozen=True)
class _TemplateFamily:
    """Templates for one PII ``kind`` (``None`` for negatives); ``|`` separates alternatives."""

    kind: str | None
    phrases: str
    shapes: str
    trailers: str = ""


_DATE_TEMPLATES = "19##-0#-1#|20##-1#-2#|1#/0#/19##|#/#/20##|2#.0#.19##|0#-1#-##"
_SECRET_TEMPLATES = "|".join(
    ["~" * 18, "~" * 32, "~" * 40, "~" * 64, "*" * 20, "*" * 32, "*" * 43 + "="]
)
_NUMERIC_ID_TEMPLATES = "#######|########|#########|##########|###########|###-#######|###-##-####|### ## ####"
_LONG_NUMBER_TEMPLATES = (
    "################|#### #### #### ####|####-####-####-####|####.####.####.####"
)
_IBAN_TEMPLATES = (
    "DE## #### #### #### #### ##|ES######################|GB## WEST #### #### #### ##"
)

_TEMPLATE_FAMILIES = (
    _TemplateFamily(
        "email",
        "|email |write to |Kontakt: ",
        "& [at] & [dot] com|&.&(at)&.org|&## @ &.net",
    ),
    _TemplateFamily(
        "ip",
        "|from |client IP: |host ",
        "2001:db8::~~~~|fe80::~~~:~~~~:~~~~|" + "~~~~:" * 7 + "~~",
    ),
    _TemplateFamily(
        "card",
        "|card |paid with |Kreditkarte: |carte |tarjeta ",
        _LONG_NUMBER_TEMPLATES,
    ),
    _TemplateFamily("card", "|2 |17 |card 1 ", _LONG_NUMBER_TEMPLATES, "| 0#/2#| ###"),
    _TemplateFamily(
        "phone",
        "||call |Phone: |Tel. |fax |appelez le |llame al ",
        "(###) ###-####|###-###-####|###.###.####|0# ## ## ## ##|0### #######|0##/########",
    ),
    _TemplateFamily(
        "phone",
        "call |phone |Mobile: |Tel: |Handy |móvil ",
        "##########|###-####|### ### ###",
    ),
    _TemplateFamily("iban", "|IBAN |IBAN: |transfer to |Konto ", _IBAN_TEMPLATES),
    _TemplateFamily("national_id", "|SSN |social security number ", "###-##-####"),
    _TemplateFamily(
        "national_id", "SSN: |tax id |passport no. |Ausweis ", "#########|### ## ####"
    ),
    _TemplateFamily(
        "birth_date",
        "born |born on |DOB: |date of birth |geboren am |né le |nacido el ",
        _DATE_TEMPLATES,
    ),
    _TemplateFamily(
        "secret",
        "token = \"|api_key='|secret: |password=|Bearer |access key |AUTH_TOKEN=|Passwort: ",
        _SECRET_TEMPLATES,
    ),
    _TemplateFamily(
        "secret",
        'password: |password=|pwd = "|mot de passe: |contraseña: ',
        "&##!|&&|**********",
    ),
    _TemplateFamily(
        "secret",
        "||key |id=",
        "|".join(
            ["AKIA" + "%" * 16, "ghp_" + "*" * 36, "sk-" + "*" * 32, "AIza" + "*" * 35]
        ),
    ),
    _TemplateFamily(
        None,
        "order |Invoice: |serial no. |ticket #|SKU |Bestellung |facture |pedido ",
        _NUMERIC_ID_TEMPLATES,
    ),
    _TemplateFamily(None, "|tracking |order no. |serial: ", _LONG_NUMBER_TEMPLATES),
    _TemplateFamily(
        None,
        "|about |total: |population |$",
        "#######|##########|#########|# ### ###|#.###.###",
    ),
    _TemplateFamily(
        None,
        "|in |pages |x = ",
        "19##-20##|####-####|##.######|#.########|19## 19## 20##",
    ),
    _TemplateFamily(
        None,
        "|ISBN |part ",
        "978-#-##-######-#|#-####-####-#|# # # # # # # #|XK##" + "%" * 12,
    ),
    _TemplateFamily(None, "||on |published |Updated: |due |am |le ", _DATE_TEMPLATES),
    _TemplateFamily(
        None, "|version |release |build: |v", "#.#.##|#.##.####|##.#.####.###"
    ),
    _TemplateFamily(None, "|at |Time: |ratio ", "1#:2#:3#|#:##:##|1:2:4"),
    _TemplateFamily(
        None, '|commit |sha256: |checksum=|md5 |hash = "', _SECRET_TEMPLATES
    ),
    _TemplateFamily(None, "|uuid |id: ", "~~~~~~~~-~~~~-~~~~-~~~~-~~~~~~~~~~~~"),
    _TemplateFamily(
        None, "|see |https://example.org/", "&-&-20##-&|&/&/20##/&|&_&_v#_&|&&##&&"
    ),
    _TemplateFamily(
        None,
        'Note: |as follows: |colour=|name = "|mode: |the key point is this: a ',
        "&&|&&.|&_&",
    ),
    _TemplateFamily(None, "|buy |sold ", "## @ #.##|# @ ##.##"),
)


def generate_annotated_sentences(
    spark: SparkSession, count: int = NUM_SENTENCES, seed: int = 0
) -> DataFrame:
    """Generate ``count`` rows of ``text`` and labeled ``spans`` (``kind``, ``start``, ``end``)."""
    rng = Random(seed)
    rows = [
        _generate_sentence(_TEMPLATE_FAMILIES[i % len(_TEMPLATE_FAMILIES)], rng)
        for i in range(count)
    ]
    schema = "array<struct<text: string, spans: array<struct<kind: string, start: int, end: int>>>>"
    return spark.range(1, numPartitions=1).select(
        inline(from_json(lit(json.dumps(rows)), schema))
    )


def _generate_sentence(family: _TemplateFamily, rng: Random) -> dict:
    phrase = rng.choice(family.phrases.split("|"))
    value = _fill_template(rng.choice(family.shapes.split("|")), rng)
    if family.kind in _CHECK_DIGITS:
        value = _CHECK_DIGITS[family.kind](value)
    prefix = (
        _fill_template(rng.choice(["", "& ", "& & &, ", "& &.\n", "& & & & & & "]), rng)
        + phrase
    )
    quote = phrase[-1] if phrase.endswith(("'", '"')) else ""
    suffix = rng.choice(family.trailers.split("|")) + quote
    suffix = _fill_template(
        suffix + rng.choice(["", " & &", ", & & &", "\n& &", " &. & &"]), rng
    )
    span = {"kind": family.kind, "start": len(prefix), "end": len(prefix) + len(value)}
    return {"text": prefix + value + suffix, "spans": [span] if family.kind else []}


def _fill_template(template: str, rng: Random) -> str:
    def expand_symbol(symbol: str) -> str:
        if symbol == "&":
            return "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 3)))
        return rng.choice(_ALPHABETS.get(symbol, symbol))

    return "".join(map(expand_symbol, template))


def _with_luhn_digit(value: str) -> str:
    digits = [int(digit) for digit in re.findall("[0-9]", value[:-1])][::-1]
    total = sum(sum(divmod(2 * digit, 10)) for digit in digits[::2]) + sum(digits[1::2])
    return f"{value[:-1]}{-total % 10}"


def _with_iban_digits(value: str) -> str:
    rotated = f"{value[4:]}{value[:2]}00".replace(" ", "")
    number = int("".join(str(int(character, 36)) for character in rotated))
    return f"{value[:2]}{98 - number % 97:02}{value[4:]}"


_CHECK_DIGITS = {"card": _with_luhn_digit, "iban": _with_iban_digits}
