"""Synthetic training data to bootstrap the secret classifier until reviewed findings are available.

Every value is generated from a hash of its row number. None is, or ever was, a real credential.
"""

from itertools import count

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.columns import let
from tallyhouse.llm.secret_scan import DICTIONARY, KEY_PREFIXES

# Templates for credential, identifier and neutral contexts. @@ marks the position of the value.
_CREDENTIAL_CONTEXTS = (
    'token = "@@"',
    "api_key: '@@'",
    '"client_secret": "@@",',
    "export ACCESS_TOKEN=@@\n",
    "SECRET_KEY = '@@'",
    "password=@@;",
    'login(name, password="@@")',
    "<database pwd='@@'/>",
    "db.passwd: @@\n",
    "Authorization: Bearer @@\n",
    "postgres://admin:@@@host/main",
)
_PROSE_CREDENTIAL_CONTEXTS = (
    "my key is @@ ",
    "use @@ as the token ",
    "the password @@ ",
)
_IDENTIFIER_CONTEXTS = (
    "commit @@\n",
    'sha256 = "@@"',
    "checksum: @@\n",
    '"integrity": "@@",',
    "request_id=@@ ",
    'ETag: "@@"',
    "uuid: '@@'",
    "see @@ (md5) ",
)
_SETTING_CONTEXTS = (
    'name = "@@"',
    "value: @@\n",
    "Note: @@ ",
    '"title": "@@",',
    "mode=@@ ",
)
_PROSE_CONTEXTS = ("@@ ", "(@@) ", "@@.\n", "\n@@\n")
_CODE_CONTEXTS = (
    "result = @@\n",
    "(size, type=@@, ",
    "assert found == @@\n",
    "def run(item: @@:\n",
    "sort(rows, key=@@\n",
    "keys = @@\n",
)
_CODE_CREDENTIAL_CONTEXTS = (
    "self.token = @@\n",
    "password = @@\n",
    "login(secret=@@, ",
)
_ESCAPE_SEQUENCE_CONTEXTS = (
    "\\x08\\n\\@@\\x18",
    'data = b"\\@@"',
    "\\x03key\\x12\\@@\\x01",
)

_SAMPLE_PATHS = (
    "tests/test_login.py",
    "docs/setup.md",
    "examples/app.js",
    "fixtures/users.json",
)
_OTHER_PATHS = (
    ".env",
    "config/prod.yml",
    "deploy/run.sh",
    "app/main.py",
    "forum",
    "web",
    "",
)
_PLACEHOLDERS = (
    "<your-token-here>",
    "YOUR_API_KEY",
    "${DB_PASSWORD}",
    "{{secret_value}}",
    "[REDACTED]",
    "changeme",
    "os.environ[",
    "getpass()",
    "required",
)
_SYLLABLES = (
    "an ber ble ch con de en er es ge ha in keit la le li ly mo nd nt on ou pf que ra re sch sh st "
    "ta th ti tion tz un ver wh zu"
).split()


def generate_synthetic_findings(
    spark: SparkSession, n_findings: int = 8_000, seed: int = 0
) -> DataFrame:
    """Generate findings with ``value``, ``before``, ``after``, ``path`` and ``is_secret``.

    Rows cycle through a fixed list of scenarios. Private keys and keys of known services are always
    secrets. Other random keys are secrets except in identifier contexts. Hex strings, UUIDs, digits
    and passwords are secrets only in credential contexts, excluding weak passwords in tests and
    documentation. Words, names, paths, placeholders, expressions and escaped bytes are never
    secrets.
    """
    salts = count()

    def randint(low: int, high: int) -> Column:
        row_hash = F.xxhash64(F.lit(f"{seed}:{next(salts)}"), "id")
        return (F.pmod(row_hash, high - low + 1) + low).cast("int")

    def one_of(*choices: str | Column) -> Column:
        if all(isinstance(choice, str) for choice in choices):
            return F.split_part(
                F.lit("|".join(choices)), F.lit("|"), randint(1, len(choices))
            )
        return F.elt(randint(1, len(choices)), *map(F.lit, choices))

    def random_phrase(
        choices: tuple[str, ...], low: int, high: int, separator: str
    ) -> Column:
        samples = F.array(*(one_of(*choices) for _ in range(high)))
        return F.array_join(F.slice(samples, 1, randint(low, high)), separator)

    def random_hex(length: Column) -> Column:
        return F.left(
            F.sha2(F.concat(F.lit(f"{seed}:{next(salts)}:"), "id"), 512), length
        )

    def random_base64(
        min_len: int, max_len: int, excluded_chars: str = "=\r\n"
    ) -> Column:
        encoded = F.base64(F.unhex(random_hex(F.lit(128))))
        return F.left(
            F.translate(encoded, excluded_chars, ""), randint(min_len, max_len)
        )

    def random_alnum(min_len: int, max_len: int) -> Column:
        return random_base64(min_len, max_len, "+/=\r\n")

    def random_name() -> Column:
        words = random_phrase(DICTIONARY + tuple(_SYLLABLES) * 3, 1, 4, " ")
        cased = let(
            words, lambda text: one_of(F.initcap(text), text, text, F.upper(text))
        )
        joined = F.replace(cased, F.lit(" "), one_of("", "_"))
        return F.concat(joined, one_of("", "", "", "", "1", "2", "8", "32", "64"))

    generic_key = one_of(
        random_alnum(20, 64),
        random_base64(32, 80),
        F.concat_ws(
            ".", random_alnum(24, 40), random_base64(40, 80), random_base64(40, 80)
        ),
    )
    key_suffix = one_of(random_alnum(16, 40), F.upper(random_alnum(16, 20)))
    service_key = F.concat(one_of(*KEY_PREFIXES), key_suffix)
    private_key = F.concat_ws(
        "\n",
        F.lit("-----BEGIN PRIVATE KEY-----"),
        F.array_repeat(random_base64(64, 64), randint(2, 25)),
        F.lit("-----END PRIVATE KEY-----"),
    )
    digest = random_hex(randint(12, 64))
    uuid = F.regexp_replace(
        random_hex(F.lit(32)), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"
    )
    hex_value = one_of(digest, F.upper(digest), uuid)
    password = F.concat(random_alnum(5, 9), one_of(*"!#7%$*._"), random_alnum(3, 8))
    symbol_password = F.translate(random_base64(10, 44), "+/01IOlqZ", "-_.()!$*?")
    weak_password = F.concat(
        F.initcap(random_phrase(_SYLLABLES, 3, 4, "")), randint(10, 9999)
    )
    word = random_phrase(_SYLLABLES, 3, 16, "")
    non_secret = one_of(
        word,
        F.initcap(word),
        F.upper(word),
        F.replace(F.initcap(random_phrase(DICTIONARY, 2, 6, " ")), F.lit(" ")),
        F.replace(
            random_phrase(DICTIONARY, 1, 6, " "), F.lit(" "), one_of("_", "-", "/", ".")
        ),
        F.upper(random_phrase(DICTIONARY, 2, 5, "_")),
        F.concat(random_phrase(DICTIONARY, 2, 5, "/"), F.lit("-"), randint(1, 2030)),
        F.repeat(one_of("x", "X", "0", "*", "-", "_"), randint(6, 60)),
        one_of(*_PLACEHOLDERS),
    )
    digits = F.translate(random_hex(randint(6, 40)), "abcdef", "012345")
    call = F.concat(
        random_name(),
        one_of(*"...(["),
        random_name(),
        one_of("", "()", "(", ")", "())", "[0]"),
    )
    argument = F.concat(
        one_of(*".(([_*"), one_of(random_name(), randint(0, 9999).cast("string"))
    )
    expression = F.concat(call, one_of("", argument), one_of("", "", ")"))
    number_suffix = one_of("", "e-10", "e+05", "j", ")", "]", ".0rc1", "-01T12")
    number = F.concat(
        one_of("", "-", "[", "("), randint(0, 2030), one_of(*"..-"), randint(0, 10**6)
    )
    escaped = F.concat(
        F.lit("x"), random_hex(F.lit(2)), random_name(), one_of("", "_"), random_name()
    )
    escaped_bytes = F.regexp_replace(digest, "(..)", r"\\x$1")

    secret_contexts = _CREDENTIAL_CONTEXTS + _PROSE_CREDENTIAL_CONTEXTS
    neutral_contexts = _SETTING_CONTEXTS + _PROSE_CONTEXTS
    all_paths = _SAMPLE_PATHS + _OTHER_PATHS
    scenarios = [
        (generic_key, secret_contexts, all_paths, True),
        (generic_key, neutral_contexts, all_paths, True),
        (generic_key, _IDENTIFIER_CONTEXTS, all_paths, False),
        (
            service_key,
            secret_contexts + neutral_contexts + _IDENTIFIER_CONTEXTS,
            all_paths,
            True,
        ),
        (private_key, secret_contexts + neutral_contexts, all_paths, True),
        (hex_value, secret_contexts, all_paths, True),
        (hex_value, _IDENTIFIER_CONTEXTS + neutral_contexts, all_paths, False),
        (
            one_of(password, random_hex(randint(12, 24)), digits),
            _CREDENTIAL_CONTEXTS,
            all_paths,
            True,
        ),
        (
            F.translate(random_base64(10, 32), "+/", "-_"),
            _CREDENTIAL_CONTEXTS,
            all_paths,
            True,
        ),
        (symbol_password, _CREDENTIAL_CONTEXTS, all_paths, True),
        (weak_password, _CREDENTIAL_CONTEXTS, _OTHER_PATHS, True),
        (weak_password, _CREDENTIAL_CONTEXTS, _SAMPLE_PATHS, False),
        (
            one_of(password, weak_password, digits),
            _IDENTIFIER_CONTEXTS + neutral_contexts,
            all_paths,
            False,
        ),
        (non_secret, secret_contexts, all_paths, False),
        (non_secret, _IDENTIFIER_CONTEXTS + _SETTING_CONTEXTS, all_paths, False),
        (non_secret, _PROSE_CONTEXTS, all_paths, False),
        (expression, _CODE_CONTEXTS + _CODE_CREDENTIAL_CONTEXTS, all_paths, False),
        (call, _CODE_CONTEXTS + neutral_contexts, all_paths, False),
        (
            one_of(random_name(), F.concat(number, number_suffix)),
            _CODE_CONTEXTS + neutral_contexts,
            all_paths,
            False,
        ),
        (one_of(escaped, escaped_bytes), _ESCAPE_SEQUENCE_CONTEXTS, all_paths, False),
    ]
    branches = (
        F.when(
            F.col("id") % len(scenarios) == i,
            F.array(value, one_of(*contexts), one_of(*paths), F.lit(str(is_secret))),
        )
        for i, (value, contexts, paths, is_secret) in enumerate(scenarios)
    )
    # Wrap this large expression in a higher-order function so that Spark skips codegen for it.
    finding = F.transform(F.array("id"), lambda _: F.coalesce(*branches))[0].alias(
        "finding"
    )
    value, context, path, is_secret = (F.col("finding")[i] for i in range(4))
    before, after = (F.split_part(context, F.lit("@@"), F.lit(part)) for part in (1, 2))
    return (
        spark.range(0, n_findings, numPartitions=4)
        .select(finding)
        .select(
            value.alias("value"),
            before.alias("before"),
            after.alias("after"),
            path.alias("path"),
            is_secret.cast("boolean").alias("is_secret"),
        )
    )
