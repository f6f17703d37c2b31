"""Extract model features from a PII candidate's format and surrounding context."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    coalesce,
    length,
    lit,
    regexp_count,
    regexp_extract,
    reverse,
    when,
)

from tapeworks.llm.pii.candidates import KEY_PREFIXES
from tapeworks.llm.pii.checksums import is_card_number, is_iban

# Context keyword prefixes for each PII type, in English, German, French and Spanish.
PII_CONTEXT_PATTERNS = {
    "email": "e-?mail|mail|write|contact|kontakt|courriel|correo",
    "ip": "ip|ipv6|address|host|client|login|adresse|dirección",
    "card": "card|visa|mastercard|amex|paid|karte|kreditkarte|carte|tarjeta",
    "phone": "phone|tel|tél|call|mobile|cell|fax|whatsapp|ruf|handy|appel|móvil|llam",
    "iban": "iban|account|transfer|konto|compte|cuenta",
    "national_id": "ssn|social security|tax id|taxpayer|passport|ausweis|steuer|sécurité|seguro",
    "birth_date": "born|birth|dob|geboren|geburt|née? le|naissance|naci",
    "secret": (
        "passw|pwd|secret(?!ar)|token|(?:api)?key(?![a-z])|bearer|auth(?:oriz|(?!or))|kennwort"
        "|mot de passe|contraseña|clave"
    ),
}

# Context keyword prefixes that indicate non-personal numbers and identifiers.
NON_PII_CONTEXT_PATTERN = (
    "order|invoice|isbn|sku|serial|part|model|version|release|build|commit|sha|md5|hash|checksum"
    "|uuid|ticket|track|total|price|page|publish|updat|due|popul|bestell|rechnung|commande"
    "|facture|pedido|factura"
)

_COUNT_FEATURE_PATTERNS = {
    "digits": "[0-9]",
    "lower_case": "[a-z]",
    "upper_case": "[A-Z]",
    "beyond_hex": "[g-zG-Z]",
    "groups": "[A-Za-z0-9]+",
    "dots": r"\.",
    "dashes": "-",
    "slashes": "/",
    "blanks": " ",
    "brackets": r"[(\[]",
    "class_changes": "[0-9](?=[A-Za-z])|[A-Za-z](?=[0-9])|[a-z](?=[A-Z])",
}


def features(candidate: Column) -> dict[str, Column]:
    """Return a candidate's integer and boolean feature columns, keyed by name."""
    value = candidate["value"]
    before = candidate["before"]
    after = candidate["after"]
    kind = candidate["kind"]
    keyword_matches = (
        when(kind == name, _contains_keyword(before, pattern))
        for name, pattern in PII_CONTEXT_PATTERNS.items()
    )
    return {
        "generator": candidate["generator"],
        "length": length(value),
        **{
            name: regexp_count(value, lit(pattern))
            for name, pattern in _COUNT_FEATURE_PATTERNS.items()
        },
        "first_group": length(regexp_extract(value, "[A-Za-z0-9]+", 0)),
        "last_group": length(regexp_extract(reverse(value), "[A-Za-z0-9]+", 0)),
        "leading_zero": value.startswith("0"),
        "key_prefix": value.rlike(f"^(?:{'|'.join(KEY_PREFIXES)})"),
        "card_checksum": is_card_number(value),
        "iban_checksum": is_iban(value),
        "own_cue": coalesce(*keyword_matches),
        "thing_cue": _contains_keyword(before, NON_PII_CONTEXT_PATTERN),
        "assigned": before.rlike(r"""[=:] ?["']?\z"""),
        "joined_left": before.rlike(r"(?:[\p{L}\p{N}+/#$€]|[0-9][ .,:-])\z"),
        "joined_right": after.rlike(r"^(?:[\p{L}\p{N}%/@]|[ .,:-][0-9]|\.\p{L})"),
    }


def feature_vector(candidate: Column) -> Column:
    """Return :func:`features` as an integer array column."""
    return array(*(feature.cast("int") for feature in features(candidate).values()))


def _contains_keyword(context: Column, pattern: str) -> Column:
    return context.rlike(rf"(?iu)(?<!\p{{L}})(?:{pattern})")
