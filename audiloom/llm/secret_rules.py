"""Regex rules for detecting secrets in text."""

import hashlib
import re
from collections.abc import Iterator
from dataclasses import astuple, dataclass, replace


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that detects one kind of secret.

    Reports capture group `group` of each leftmost, non-overlapping match if it has at least `min_length` characters.
    With `whole_match`, the span covers the entire match, but `min_length` still applies to `group`.

    `hint` is an RE2 prefilter that must match every text containing such a secret. It runs in linear time and lets
    most texts skip the slower search for offsets.
    """

    kind: str
    pattern: str
    hint: str = ""
    group: int = 0
    min_length: int = 1
    whole_match: bool = False

    @property
    def version(self) -> str:
        """An identifier that changes whenever the rule definition changes."""
        return f"{self.kind}@{hashlib.sha256(repr(astuple(self)).encode()).hexdigest()[:12]}"

    def spans(self, text: str) -> Iterator[tuple[int, int]]:
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield match.span(0 if self.whole_match else self.group)


_ASSIGNMENT_PATTERN = r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""

# Values assigned to credential-like names, cloud access key ids, and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign", _ASSIGNMENT_PATTERN, hint=_ASSIGNMENT_PATTERN, group=2, min_length=6
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", hint=r"AKIA[A-Z0-9]{16}", min_length=20),
    SecretRule("hex", r"[0-9a-f]+", hint=r"[0-9a-f]{24}", min_length=24),
)

# The base rules plus PEM private keys (including any header lines), JSON Web Tokens, and passwords in URLs.
RULES = (
    *BASE_RULES,
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----(?:\s++[A-Za-z-]++: [^\r\n]*+)*+"
        r"[A-Za-z0-9+/=\s]+-----END [A-Z ]{0,20}PRIVATE KEY-----",
        hint="PRIVATE KEY-----",
    ),
    SecretRule(
        "web_token", r"(?<![\w-])eyJ[\w-]{8,}\.eyJ[\w-]{8,}\.[\w-]{8,}", hint=r"\.eyJ"
    ),
    SecretRule(
        "url_password", r"://[^\s:/@]+:([^\s/@]+)@", hint="://", group=1, min_length=4
    ),
)

# Reported spans cover an assignment's name and value, whereas redaction masks only the value.
REPORT_RULES = tuple(replace(rule, whole_match=rule.kind == "assign") for rule in RULES)
