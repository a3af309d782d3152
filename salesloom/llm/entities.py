"""Detect PII with regular expressions: contact details, addresses, account numbers, secrets and names."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Common given names, by gender and script.
GIVEN_NAMES = {
    ("female", "Latin"): (
        "Alice Anna Barbara Camille Carmen Catherine Charlotte Claudia Elena Elizabeth Emily Emma Hannah Isabel Jane "
        "Jennifer Jessica Julia Karen Laura Linda Lucia Margaret Maria Marie Mary Monika Olivia Patricia Sarah Sophie "
        "Susan"
    ).split(),
    ("male", "Latin"): (
        "Andreas Andrew Antonio Carlos Charles Christopher Daniel David Francisco George Hans Jacques James Javier "
        "John Jorge Joseph Juan Klaus Luis Manuel Matthew Michael Miguel Nicolas Paul Peter Pierre Richard Robert "
        "Thomas William"
    ).split(),
    (
        "female",
        "Cyrillic",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "male",
        "Cyrillic",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    ("female", "Greek"): "Αικατερίνη Βασιλική Γεωργία Ελένη Μαρία Σοφία".split(),
    (
        "male",
        "Greek",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης".split(),
}
# Honorifics in English, German, French and Spanish.
TITLES = "Mr Mrs Ms Miss Dr Prof Herr Frau Monsieur Madame Mme Mlle Sr Sra Señor Señora".split()
# Self-introduction phrases in the same languages.
_NAME_INTRODUCTION = (
    "[Mm]y name is|[Ii]ch heiße|[Mm]ein Name ist|[Jj]e m['’]appelle|[Mm]e llamo"
)
# Street types in the same languages.
_ENGLISH_STREET = "Avenue|Ave|Boulevard|Blvd|Drive|Lane|Road|Rd|Street|St"
_GERMAN_STREET = r"allee|gasse|straße|strasse|str\.|weg"
_FRENCH_STREET = "allée|avenue|boulevard|chemin|impasse|quai|rue"
_SPANISH_STREET = "Avenida|Calle|Paseo|Plaza"
# Particles in personal and street names.
_NAME_PARTICLE = "da|de|del|der|des|di|du|la|las|los|van|von"

# Matches the non-identifying parts of an address: street types and particles.
STREET_WORDS = (
    rf"(?iu)(?<!\S)(?:{_ENGLISH_STREET}|{_FRENCH_STREET}|{_SPANISH_STREET}|{_NAME_PARTICLE})(?!\S)"
    rf"|(?:{_GERMAN_STREET})(?= \d)"
)


class EntityPattern(NamedTuple):
    """Regex for one entity type. Only ``value`` is PII; the ``lead`` prefix and ``trail`` suffix are preserved."""

    kind: str
    value: str
    lead: str = ""
    trail: str = ""


_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEX_GROUP = "[0-9A-Fa-f]{1,4}"
_TOKEN_CHAR = "[A-Za-z0-9+/_-]"
_HAS_DIGIT = r"(?=[A-Za-z+/_-]*+\d)"
_SECRET_LABEL = r"""(?i:(?:api|access|secret|private)[_-]?key|token|secret|passw(?:or)?d|pwd)["']? {0,4}"""
# Access key and token prefixes of well-known services.
_KEY_PREFIX = (
    r"A[KS]IA(?=[A-Z0-9]{16}\b)|AIza|gh[oprsu]_|github_pat_|[rs]k_(?:live|test)_"
)
# International calling codes. They are prefix-free, so they can be matched without a separator.
_CALLING_CODE = r"[17]|2[07]|3[0-469]|4[013-9]|5[1-8]|6[0-6]|8[1246]|9[0-58]|\d{1,3}"

_NAME = r"\p{Lu}(?:['’]\p{Lu})?\p{Ll}\p{L}{0,40}(?:-\p{Lu}\p{L}{1,40})?"
_NAMES = f"(?: (?:{_NAME_PARTICLE})){{0,2}}(?: {_NAME}){{1,2}}"
# Exclude years to avoid false positives such as "In 2008 Wall Street fell".
_HOUSE_NUMBER = r"(?!(?:19|20)\d\d\b)[1-9]\d{0,4}[A-Za-z]?"
_ADDRESS = (
    rf"{_HOUSE_NUMBER}(?:(?: {_NAME}){{1,3}} (?:{_ENGLISH_STREET})|,? (?:{_FRENCH_STREET}){_NAMES})"
    rf"|(?=\p{{Lu}})(?:.\p{{Ll}}{{2,30}}(?:{_GERMAN_STREET})|(?:{_SPANISH_STREET}){_NAMES},?) {_HOUSE_NUMBER}"
)

# If two patterns match at the same position, the one listed first takes precedence.
ENTITY_PATTERNS = (
    EntityPattern(
        "email",
        r"[\p{L}\p{N}][\p{L}\p{N}._%+-]{0,63}+@(?:[\p{L}\p{N}-]{1,63}+\.){1,8}",
        trail=r"\p{L}{2,24}",
    ),
    EntityPattern(
        "secret",
        _TOKEN_CHAR + "{8,}+",
        lead=rf"""{_SECRET_LABEL}(?:[=:] {{0,4}}["']|= {{0,4}})""",
    ),
    EntityPattern("secret", _TOKEN_CHAR + "{16,}+", lead=_KEY_PREFIX),
    # These prefixes also occur in ordinary prose, so the value must contain a digit.
    EntityPattern(
        "secret",
        _HAS_DIGIT + _TOKEN_CHAR + "{8,}+",
        lead=f"{_SECRET_LABEL}: {{0,4}}|Bearer |sk-|xox[abp]-",
    ),
    EntityPattern(
        "iban", r"[A-Z]{2}\d{2}(?=[A-Z ]{0,6}\d)(?: ?[A-Z0-9]{4}){2,7}(?: ?\d{1,3})?"
    ),
    EntityPattern("ipv4", rf"(?<!\d\.){_OCTET}(?:\.{_OCTET}){{3}}(?!\.\d)"),
    EntityPattern(
        "ipv6",
        rf"(?:{_HEX_GROUP}:){{7}}{_HEX_GROUP}|(?:{_HEX_GROUP}:){{2,6}}(?::{_HEX_GROUP}){{1,5}}",
    ),
    EntityPattern("card", r"\d{14,19}|\d{4}(?:[ -]\d{4}){3}|\d{4}[ -]\d{6}[ -]\d{5}"),
    EntityPattern("national_id", r"\d{3}-\d{2}-\d{4}"),
    EntityPattern(
        "phone",
        r"\(\d{2,4}\)[ .-]?\d{3,4}[ .-]?\d{3,4}|\d{3}[.-]\d{3}[.-]\d{4}",
        lead=r"(?:\+\d{1,3}[ .-]?)?",
    ),
    EntityPattern(
        "phone", r"\d(?:[ .-]?\d){7,12}", lead=rf"\+(?:\d{{1,3}}[ .-]|{_CALLING_CODE})"
    ),
    EntityPattern("address", _ADDRESS),
)
# Entity types whose values are compared ignoring separators or ignoring case, respectively.
SEPARATOR_INSENSITIVE_KINDS = ("iban", "card", "national_id", "phone")
CASE_INSENSITIVE_KINDS = ("address", "email", "ipv6", "given_name", "surname")

_START = r"(?<![\p{L}\p{N}])"
_END = r"(?![\p{L}\p{N}])"
_ANY_ENTITY = "|".join(
    f"(?:{pattern.lead})(?:{pattern.value})(?:{pattern.trail})"
    for pattern in ENTITY_PATTERNS
)
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE = "|".join(TITLES)
_FULL_NAME = (
    rf"(?=\p{{Lu}})(?:(?:(?:{_TITLE})\.?|{_GIVEN_NAME})(?: (?:{_TITLE}|\p{{Lu}})\.){{0,3}}{_NAMES}"
    rf"|(?<=\p{{Ll}} )(?<=(?:{_NAME_INTRODUCTION}) ){_NAME}(?:{_NAMES})?)"
)
# Cheap prefilter that rules out most texts without PII. Looks for a digit, code-like punctuation, or an uppercase
# letter in mid-sentence, after a title or at the start of an access key.
_ENTITY_PREFILTER = (
    r"[0-9@=_:\p{Lu}](?:(?<=[0-9@=_])|(?<=:) {0,4}[\"']|(?<=\p{Ll} .)"
    rf"|(?<=\. .)(?<=(?:{_TITLE})\. .)|(?<=A)(?:[KS]IA|Iza))"
)


def has_entities(text: Column) -> Column:
    """Check whether the text contains any PII; false for null."""
    return F.when(
        text.rlike(_ENTITY_PREFILTER),
        text.rlike(f"{_START}(?:{_ANY_ENTITY}|{_FULL_NAME}){_END}"),
    ).otherwise(False)


def build_mention_pattern(text: Column) -> Column:
    """Build the regex that matches all PII mentions in a text.

    A name is detected if it follows a title, a known given name or a phrase like "my name is", and is not part of
    an address. Each word of the name then counts as a mention, even on its own or in uppercase. Initials and
    particles are excluded.
    """
    full_names = F.regexp_extract_all(
        text, F.lit(f"{_START}(?:{_ADDRESS}|({_FULL_NAME})){_END}"), 1
    )
    joined_names = F.array_join(full_names, " ")
    name_words = F.array_except(
        F.regexp_extract_all(joined_names, F.lit(r"\p{Lu}\p{L}+"), 0), F.lit(TITLES)
    )
    case_variants = F.transform(
        name_words, lambda word: F.concat_ws("|", word, F.upper(word))
    )
    return F.concat(
        F.lit(f"{_START}(?:"),
        F.concat_ws("|", F.lit(_ANY_ENTITY), case_variants),
        F.lit(f"){_END}"),
    )


def parse_mention(mention: Column) -> Column:
    """Parse a mention into a struct of ``kind``, ``lead``, ``value`` and ``trail``."""

    def build_struct(kind: Column, get_group: Callable[[int], Column]) -> Column:
        return F.struct(
            kind.alias("kind"),
            get_group(1).alias("lead"),
            get_group(2).alias("value"),
            get_group(3).alias("trail"),
        )

    def match_pattern(pattern: EntityPattern) -> Column:
        regex = rf"\A({pattern.lead})({pattern.value})({pattern.trail})\z"
        parsed = build_struct(
            F.lit(pattern.kind), lambda group: F.regexp_extract(mention, regex, group)
        )
        return F.when(mention.rlike(regex), parsed)

    name_kind = F.when(is_given_name(mention), "given_name").otherwise("surname")
    return F.coalesce(
        *map(match_pattern, ENTITY_PATTERNS),
        build_struct(name_kind, lambda group: mention if group == 2 else F.lit("")),
    )


def is_given_name(word: Column) -> Column:
    return word.rlike(rf"(?iu)\A(?:{_GIVEN_NAME})\z")


def identity(kind: Column, value: Column) -> Column:
    """Return the canonical form of an entity value, removing separators or lowercasing depending on its type."""
    without_separators = F.when(
        kind.isin(*SEPARATOR_INSENSITIVE_KINDS),
        F.regexp_replace(value, "[^A-Z0-9]", ""),
    )
    return without_separators.when(
        kind.isin(*CASE_INSENSITIVE_KINDS), F.lower(value)
    ).otherwise(value)
