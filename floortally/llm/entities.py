"""Detect personally identifiable information (PII) and secrets in a single text."""

import re
from collections.abc import Iterable
from typing import NamedTuple

# Common given names by script and gender. Each name is replaced with another from the same list.
GIVEN_NAMES = {
    (
        "latin",
        "female",
    ): "Alice Anna Barbara Carmen Claire Elizabeth Emily Emma Fatima Ingrid Isabel Jane Jennifer "
    "Julia Laura Linda Lucía Maria Marie Mary Olivia Patricia Priya Sarah Sophie Susan Ursula".split(),
    (
        "latin",
        "male",
    ): "Ahmed Andrew Antonio Bob Carlos Charles Daniel David François Hans James Javier John José "
    "Joseph Juan Jürgen Klaus Michael Paul Peter Pierre Rajesh Richard Robert Thomas William".split(),
    (
        "cyrillic",
        "female",
    ): "Анна Екатерина Елена Ирина Мария Наталья Ольга Светлана Татьяна Юлия".split(),
    (
        "cyrillic",
        "male",
    ): "Александр Алексей Андрей Владимир Дмитрий Иван Михаил Николай Павел Сергей".split(),
    (
        "greek",
        "female",
    ): "Αικατερίνη Βασιλική Γεωργία Δήμητρα Ελένη Μαρία Σοφία".split(),
    (
        "greek",
        "male",
    ): "Γεώργιος Δημήτριος Ιωάννης Κωνσταντίνος Νικόλαος Παναγιώτης Χρήστος".split(),
}
LISTED_NAMES = {
    name.lower(): group for group, names in GIVEN_NAMES.items() for name in names
}
TITLES = (
    "Mr",
    "Mrs",
    "Ms",
    "Miss",
    "Dr",
    "Prof",
    "Herr",
    "Frau",
    "Monsieur",
    "Madame",
    "Señor",
    "Señora",
)
NAME_CUES = (
    "Dear",
    "Name:",
    "Author:",
    "Signed-off-by:",
    "name is",
    "Name ist",
    "m'appelle",
    "llamo",
    "зовут",
)
SECRET_LABELS = (
    "password",
    "passwd",
    "secret",
    "token",
    "api_key",
    "api-key",
    "apikey",
    "access_key",
)
SECRET_PREFIXES = (
    "AIza",
    "AKIA",
    "ASIA",
    "gho_",
    "ghp_",
    "github_pat_",
    "glpat-",
    "sk-",
    "sk_live_",
    "xoxb-",
    "xoxp-",
)
# A JSON Web Token (JWT) starts with a Base64-encoded opening brace and quote.
WEB_TOKEN_PREFIX = "eyJ"

_OCTET = r"(?:25[0-5]|2[0-4]\d|[01]?\d?\d)"
_HEXTET = "[0-9A-Fa-f]{1,4}"
_CAPITALISED = "[A-ZÀ-ÖØ-ÞΆ-ΫЁА-Я][a-zß-öø-žά-ώа-яё]+"
_FAMILY_NAME = rf"(?:O'|Ma?c)?{_CAPITALISED}(?:-{_CAPITALISED})?"
_GIVEN_NAME = "|".join(name for names in GIVEN_NAMES.values() for name in names)
_TITLE = rf"(?:{'|'.join(TITLES)})\.?"
_NAME_CUE = "|".join(NAME_CUES)
_SECRET_LABEL = rf"""(?i:{"|".join(SECRET_LABELS)})["']? ?[=:]"""
_SECRET_PREFIX = "|".join(SECRET_PREFIXES)
_BASE64 = "[A-Za-z0-9+/=]"
_TOKEN_PART = "[A-Za-z0-9_-]"
_KEY_HEADER = "PRIVATE KEY-----"

# The first capture group of each pattern is the entity. If matches overlap, the earlier pattern takes precedence.
_PATTERNS = [
    (kind, re.compile(pattern.replace(r"\d", "[0-9]")))
    for kind, pattern in (
        ("secret", r"://[^\s:/@]{0,99}:([^\s/@?#]+)@"),
        (
            "secret",
            rf"(?<![\w-])({WEB_TOKEN_PREFIX}{_TOKEN_PART}{{8,}}(?:\.{_TOKEN_PART}{{8,}}){{2}})",
        ),
        ("email", r"(?<![\w.+-])([\w.+-]+@(?:[\w-]+\.)+[^\W0-9_]{2,})"),
        ("secret", rf"\b((?:{_SECRET_PREFIX})[A-Za-z0-9_-]{{16,}})"),
        ("secret", rf"""{_SECRET_LABEL} ?["']([^\s"']{{6,}})"""),
        (
            "secret",
            rf"""{_SECRET_LABEL}(?:(?<==) ?| ?(?=\S{{0,99}}\d))([^\s"',;]{{5,}}[^\W_])""",
        ),
        ("secret", r"\bBearer (?=\S{0,99}\d)([A-Za-z0-9_.~+/-]{15,}[A-Za-z0-9])"),
        ("iban", r"\b([A-Z]{2}\d{2} ?[A-Z0-9]{4}(?: ?\d{4}){2,6}(?: ?\d{1,3})?)\b"),
        (
            "card",
            r"(?<![\w+])(?<!\d\.)(\d{13,19}|\d{4}([ -])\d{4}\2\d{4}\2\d{4}|\d{4}[ -]\d{6}[ -]\d{5})(?!\d)",
        ),
        ("ipv4", rf"(?<!\d)(?<!\d\.)({_OCTET}(?:\.{_OCTET}){{3}})(?!\.?\d)"),
        (
            "ipv6",
            rf"(?<![\w:])((?:{_HEXTET}:){{7}}{_HEXTET}|(?=\w{{4}}:)(?:{_HEXTET}:){{1,6}}(?::{_HEXTET}){{1,6}})\b",
        ),
        ("national_id", r"(?<![\w-])(\d{3}-\d{2}-\d{4})(?!-?\d)"),
        (
            "phone",
            r"(?:(?<!\w)|(?<=\+1))((?:\(\d{3}\) ?|\d{3}[ .-])\d{3}[ .-]\d{4})(?!\d)",
        ),
        (
            "phone",
            r"(?<!\w)\+(?:[17]|\d{3}(?=[ -])|\d{2})[ -]?(\d(?:[ -]?\d){6,11})(?!\d)",
        ),
    )
]
# Match the key body after the PEM header. A short final line is included only if the footer follows it.
_PRIVATE_KEY = re.compile(
    rf"-----BEGIN [A-Z ]{{0,20}}{_KEY_HEADER}\s+"
    rf"({_BASE64}{{24,}}(?:\s+{_BASE64}{{24,}})*(?:\s+{_BASE64}+(?=\s+-----END))?)"
)
_NAME_WORD = rf"(?!{_TITLE}\b){_FAMILY_NAME}\b"
_PARTICLE = "(?: (?:van der|van|von|de la|del|de|di|da))?"
# Each pattern captures a given, a middle and a family name. The first two may be absent.
_PEOPLE = [
    re.compile(pattern)
    for pattern in (
        rf"\b({_GIVEN_NAME})(?: [A-Z]\.| ({_GIVEN_NAME}))? (?!\1\b)({_NAME_WORD})",
        rf"\b(?:{_TITLE}|{_NAME_CUE}) ({_NAME_WORD})(?: [A-Z]\.| ({_NAME_WORD}))?{_PARTICLE} (?!\1\b)({_NAME_WORD})",
        rf"\b{_TITLE}()()(?: [A-Z]\.)*{_PARTICLE} ({_NAME_WORD})",
    )
]
_ANY_NAME = re.compile(rf"\b{_FAMILY_NAME}\b")
_ANY_FULL_NAME = re.compile(rf"\b({_FAMILY_NAME})(?= ({_FAMILY_NAME})\b)")
_NAME_IN_ADDRESS = re.compile(r"([^\W\d_]+)[._]([^\W\d_]+)\d*@")

# Matches every line on which an entity or its header starts. An automaton-based regex engine can run it at scan speed.
PREFILTER_PATTERN = (
    rf"[0-9@]|[A-Fa-f]:[:A-Fa-f]|{_SECRET_PREFIX}|{WEB_TOKEN_PREFIX}|{_KEY_HEADER}|{_SECRET_LABEL}"
    rf"|(?:{_GIVEN_NAME}|{_TITLE}{_PARTICLE}|{_NAME_CUE}) \p{{Lu}}"
)

NUMBER_KINDS = ("phone", "card", "national_id", "iban")


class Mention(NamedTuple):
    """An entity span in code point offsets. Mentions with equal ``kind`` and ``identity`` refer to the same entity."""

    start: int
    end: int
    kind: str
    identity: str


def find_mentions(
    text: str, candidate_lines: Iterable[tuple[int, int]]
) -> list[Mention]:
    """Return the sorted, non-overlapping entity mentions found by scanning the given line spans of ``text``.

    A person's name is a known given name or a title followed by a capitalized word, or two capitalized
    words that follow a cue like "Dear" or match an email address in the text. Once a person is detected,
    standalone occurrences of their given or family name are matched throughout the text. A multiline
    private key is a single secret.
    """
    mentions, covered = [], bytearray(len(text))

    def add_mention(kind: str, start: int, end: int) -> None:
        if any(map(str.isalnum, text[start:end])) and not any(covered[start:end]):
            covered[start:end] = b"\1" * (end - start)
            mentions.append(
                Mention(start, end, kind, _normalize_identity(kind, text[start:end]))
            )

    for match in _PRIVATE_KEY.finditer(text):
        add_mention("secret", *match.span(1))
    for line_span in candidate_lines:
        for kind, pattern in _PATTERNS:
            for match in pattern.finditer(text, *line_span):
                add_mention(kind, *match.span(1))
        for match in (
            match for pattern in _PEOPLE for match in pattern.finditer(text, *line_span)
        ):
            for group, kind in enumerate(
                ("given_name", "given_name", "family_name"), 1
            ):
                add_mention(kind, *match.span(group))

    email_matches = (
        _NAME_IN_ADDRESS.match(identity)
        for _, _, kind, identity in mentions
        if kind == "email"
    )
    email_names = {match.groups() for match in email_matches if match}
    for match in _ANY_FULL_NAME.finditer(text) if email_names else ():
        if (match[1].lower(), match[2].lower()) in email_names:
            add_mention("given_name", *match.span(1))
            add_mention("family_name", *match.span(2))

    kind_by_name = {
        text[start:end]: kind
        for start, end, kind, _ in mentions
        if kind.endswith("_name")
    }
    for match in _ANY_NAME.finditer(text) if kind_by_name else ():
        if match[0] in kind_by_name:
            add_mention(kind_by_name[match[0]], *match.span())
    return sorted(mentions)


def _normalize_identity(kind: str, value: str) -> str:
    if kind in NUMBER_KINDS:
        return "".join(filter(str.isalnum, value))
    return value if kind == "secret" else value.lower()
