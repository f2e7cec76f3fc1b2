"""Synthetic labeled sentences for training the PII model when no real annotations are available."""

from collections.abc import Iterable
from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    create_map,
    inline,
    lit,
    pmod,
    size,
    split,
    struct,
    substring_index,
    transform,
    try_element_at,
    xxhash64,
)

# Vocabulary for generating code identifiers, paths and URLs.
_WORDS = (
    "account",
    "adapter",
    "api",
    "archive",
    "assets",
    "backup",
    "bin",
    "blog",
    "buffer",
    "cache",
    "client",
    "cluster",
    "config",
    "content",
    "core",
    "data",
    "debug",
    "default",
    "dev",
    "docs",
    "download",
    "engine",
    "event",
    "export",
    "filter",
    "final",
    "get",
    "guide",
    "handler",
    "home",
    "http",
    "image",
    "index",
    "lib",
    "list",
    "local",
    "log",
    "manager",
    "max",
    "model",
    "module",
    "network",
    "news",
    "node",
    "object",
    "output",
    "parser",
    "plugin",
    "product",
    "reader",
    "release",
    "report",
    "request",
    "script",
    "server",
    "service",
    "shared",
    "source",
    "src",
    "static",
    "stream",
    "string",
    "system",
    "test",
    "thread",
    "to",
    "update",
    "user",
    "util",
    "value",
    "window",
    "writer",
)
# Template placeholders: each character is replaced by a random entry from its alphabet.
_ALPHABETS = {
    "#": digits,
    "%": "0123456789abcdef",
    "^": ascii_uppercase + digits,
    "*": ascii_letters + digits,
    "$": ascii_letters + digits + "+/",
    "!": ascii_letters + digits + "-_",
    "~": ascii_lowercase,
    "<": _WORDS,
    ">": tuple(word.capitalize() for word in _WORDS),
    "|": tuple(word.upper() for word in _WORDS),
}

_GENERIC_CONTEXTS = (
    "~~~~ ~~ ~~~~~~ {} ~~~ ~~~~",
    "~~~~~ ~~~~, {}. ~~~~",
    "{} ~~ ~~~~~",
    "~~~ ~~~~~~~: {}",
    '~~~~ = "{}" ~~',
)
_PHONE_CONTEXTS = (
    "call {} ~~~~~",
    "Phone: {}",
    "tel. {} ~~",
    "~~ mobile is {}.",
    "Fax {}",
    "contact us on {}",
)
_ACCOUNT_CONTEXTS = (
    "account no. {}",
    "SSN: {}",
    "~~ card {} ~~~",
    "social security number {}.",
)
_SECRET_CONTEXTS = (
    'token = "{}" ~~',
    "API_KEY={}",
    "password: {}",
    "Authorization: Bearer {}",
    "~~~ secret is {} ~~~",
)
_REFERENCE_CONTEXTS = (
    "order {} ~~~~",
    "Invoice no. {}",
    "serial: {}",
    "ticket {}.",
    "ref {} ~~",
    "build {}",
    "ISBN {}",
)
_CHECKSUM_CONTEXTS = (
    "commit {} ~~~",
    "sha256: {}",
    'checksum = "{}"',
    "md5 {}",
    "version {}",
)
_QUANTITY_CONTEXTS = ("~~~ {} USD", "{} people", "total {}", "~~~~~ {} bytes")
_CODE_CONTEXTS = (
    "new {}(<)",
    "import <.<.{};",
    "class {} extends >",
    "< = {}()",
    "install {} ~~~",
    "the key class is {}",
)
_URL_CONTEXTS = (
    "https://www.<.{} ~~",
    "see http://<.<.{}.html",
    "<.{}?<=#",
    "(https://auth.<.{})",
    "key: www.<.{}",
)
_QUERY_STRING_CONTEXTS = ("https://<.com/<?token={}", "<.org/?api_key={}&<=#")
_FILE_CONTEXTS = (
    "open {}.~~~ ~~",
    "{}.tar.gz",
    "cd {}",
    "the key is in {}.pem",
    "password file: {}",
)

_PHONE_FORMATS = (
    "(###) ###-####",
    "(###)###-####",
    "(0#) #### ####",
    "###-###-####",
    "###.###.####",
    "### ### ####",
    "1-###-###-####",
    "0## #### ####",
    "0### ### ####",
    "0##-####-####",
    "0# ## ## ## ##",
    "0#.##.##.##.##",
    "0## ### ## ##",
    "(0###) ######",
)
_ACCOUNT_FORMATS = (
    "###-##-####",
    "### ## ####",
    "#### ###### #####",
    "####-######-#####",
    "#### #### #### ####",
    "####-####-####-####",
)
_BARE_NUMBER_FORMATS = (
    "#" * 7,
    "#" * 9,
    "#" * 10,
    "#" * 11,
    "#" * 13,
    "#" * 15,
    "#" * 16,
    "###-####",
    "#### ######",
)
_DATE_FORMATS = (
    "20##-0#-1#",
    "1#.0#.20##",
    "19##-20##",
    "19## 19## 20##",
    "0#-2#-19##",
    "20##-1#-0# 1#",
)
_NUMERIC_FORMATS = (
    "#.######",
    "##.#####",
    "# ### ###",
    "##.###.###",
    "978-#-###-#####-#",
    "#.##.####",
    "## ## ### #",
    "######.##",
)
_TABLE_ROW_FORMATS = tuple(
    " ".join(["#" * width] * cells)
    for width, cells in ((1, 7), (1, 10), (1, 19), (2, 6), (2, 9), (3, 6))
)
_SECRET_KEY_FORMATS = (
    "AKIA" + "^" * 16,
    "^" * 20,
    "^" * 24,
    "^" * 32,
    "~~~_" + "*" * 36,
    "~~-" + "*" * 48,
    "~~_<_" + "*" * 24,
    "*" * 16,
    "*" * 20,
    "*" * 24,
    "*" * 32,
    "*" * 40,
    "$" * 28,
    "$" * 40,
    "$" * 64,
    "!" * 22,
    "!" * 39,
    "!" * 60,
    "~~~~-############-" + "*" * 24,
    "~~~~~-" + "!" * 20,
)
_DIGEST_FORMATS = ("%" * 32, "%" * 40, "%" * 64, "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%")
_FILE_NAME_FORMATS = (
    "~~~~~~-~~~~-~~~~~-20##",
    "~~~/~~~~~~/~~~~~#",
    "~~~~~~~_~~~~~~_v#",
    "~~~~~~~~~~~~~~~~##",
    "IMG_20######_######",
)
_IDENTIFIER_FORMATS = (
    ">##>>>",
    ">>#>>",
    "<>>>##",
    "<#<>>>",
    ">>>V#",
    "|#>>>",
    "<|###>>",
    ">>>>>#",
    "|_|_|_##",
    "|_|###_|_|",
    "<_<##_<_<",
    "<_<_<_v#",
    "__<_<##_<__",
    "|_~~~_###_|_|###",
)
_PACKAGE_FORMATS = (
    "~##_##-<-<-~~~",
    "~~~~##-<-<-~~~-##",
    "<#-<-<-dev",
    "lib<#-<-~~~##",
    "<-<-##~-<-v#",
    "<-cp###-cp###-<_#_##",
    "~~-<-#-<-<-0#",
    "<-20##-0#-1#-<",
    "<-<_20######_<",
    ">-#-##B->",
    "<-<-<-<-<-<-20##",
)
_PATH_FORMATS = (
    "/</</<#/<-<",
    "</</v#/</######",
    "/</</20##/0#/1#/<-<",
    "</>/>>#/<_<",
    "/</</~##_##-<-~~~/<",
    "</<-#/</|",
    "/</>/>/IMG_####",
    "</</</</>##>",
)
_URL_FORMATS = (
    "com/</20##/0#/<-<-<",
    "org/</>_>_19##",
    "net/</v#/</#####",
    "io/</<#/</</|",
    "com/<-<-</########",
    "org/#/</<_<",
    "edu/</~~###/<0#",
    "com/>/>>/</####",
)
_OBFUSCATED_EMAIL_FORMATS = (
    "~~~~~ [at] ~~~~~~ [dot] ~~~",
    "~~~.~~~~(at)~~~~~.~~",
    "~~~~~~##[at]~~~~[dot]~~~",
    "~~~~ (AT) ~~~~~ (DOT) ~~",
)
_NETWORK_ADDRESS_FORMATS = (
    "%%:%%:%%:%%:%%:%%",
    "0#:#A:C#:##:#F:E#",
    "2%%%:%%%:%%%%:%%%%:%%%%:%%%:%%%%:%%%%",
    "2%%%:%%%::%%%%:%%",
    "fe80::%%%%:%%%%:%%%",
    "fd%%:%%%%:%%%%:#::#",
    "2a0%:%%%:%:%%%%::%%%%",
    "00:%%:%%:%%:%%:%%",
    "200#:%%%:0:%:0:0:0:%",
    "fe80:0:0:0:%%%:%%%%:%%:%%%%",
)
_TIME_FORMATS = (
    "1#:##:##",
    "#:##:##",
    "#:#:#",
    "0#:##:##:###",
    "##:#:#:#",
    "20##:0#:1#",
    "###:##:##",
    "20##:1#:##:##",
)

# Each case is (value formats, context templates, whether the value is PII in those contexts).
_EXAMPLE_CASES = (
    (_PHONE_FORMATS, _PHONE_CONTEXTS + _GENERIC_CONTEXTS, True),
    (_ACCOUNT_FORMATS, _ACCOUNT_CONTEXTS + _GENERIC_CONTEXTS, True),
    (_BARE_NUMBER_FORMATS, _PHONE_CONTEXTS + _ACCOUNT_CONTEXTS, True),
    (
        _BARE_NUMBER_FORMATS,
        _REFERENCE_CONTEXTS + _QUANTITY_CONTEXTS + _GENERIC_CONTEXTS,
        False,
    ),
    (_PHONE_FORMATS + _ACCOUNT_FORMATS, _REFERENCE_CONTEXTS, False),
    (_DATE_FORMATS, _REFERENCE_CONTEXTS + _PHONE_CONTEXTS + _GENERIC_CONTEXTS, False),
    (
        _NUMERIC_FORMATS + _TABLE_ROW_FORMATS,
        _QUANTITY_CONTEXTS + _GENERIC_CONTEXTS,
        False,
    ),
    (_SECRET_KEY_FORMATS, _SECRET_CONTEXTS + _QUERY_STRING_CONTEXTS, True),
    (_SECRET_KEY_FORMATS, _GENERIC_CONTEXTS, True),
    (_DIGEST_FORMATS, _SECRET_CONTEXTS + _QUERY_STRING_CONTEXTS, True),
    (_DIGEST_FORMATS, _CHECKSUM_CONTEXTS + _GENERIC_CONTEXTS, False),
    (_FILE_NAME_FORMATS, _CHECKSUM_CONTEXTS + _GENERIC_CONTEXTS, False),
    (_IDENTIFIER_FORMATS, _CODE_CONTEXTS + _GENERIC_CONTEXTS, False),
    (_PACKAGE_FORMATS, _CODE_CONTEXTS + _FILE_CONTEXTS + _GENERIC_CONTEXTS, False),
    (_PATH_FORMATS, _FILE_CONTEXTS + _GENERIC_CONTEXTS, False),
    (_URL_FORMATS, _URL_CONTEXTS, False),
    (_OBFUSCATED_EMAIL_FORMATS + _NETWORK_ADDRESS_FORMATS, _GENERIC_CONTEXTS, True),
    (_TIME_FORMATS, _PHONE_CONTEXTS + _GENERIC_CONTEXTS, False),
)


def generate_synthetic_examples(
    spark: SparkSession, num_rows: int = 9000, seed: int = 0
) -> DataFrame:
    """Generate `num_rows` labeled examples.

    Each row has a `text` containing a random value, that value's `format`, and `spans`, which holds
    the value's span if it is PII and is empty otherwise.
    """

    def build_case(
        formats: tuple[str, ...], contexts: tuple[str, ...], is_pii: bool
    ) -> Column:
        fields = {
            "format": _random_choice(formats, seed, 1),
            "sentence": _random_choice(contexts, seed, 2),
            "personal": lit(is_pii),
        }
        return struct(*(value.alias(name) for name, value in fields.items()))

    cases = array(*(build_case(*case_args) for case_args in _EXAMPLE_CASES))
    sampled_df = spark.range(num_rows).select(
        "id",
        inline(F.slice(cases, _random_index(len(_EXAMPLE_CASES), lit(seed)) + 1, 1)),
    )

    alphabets = create_map(
        *(
            part
            for key, entries in _ALPHABETS.items()
            for part in (lit(key), _array_literal(entries))
        )
    )

    def render_template(template: Column, salt: int) -> Column:
        def fill_placeholder(character: Column, position: Column) -> Column:
            alphabet = coalesce(try_element_at(alphabets, character), array(character))
            return alphabet[
                _random_index(size(alphabet), lit(seed), lit(salt), position)
            ]

        return array_join(transform(split(template, ""), fill_placeholder), "")

    rendered_df = sampled_df.select(
        "format",
        "personal",
        render_template(substring_index("sentence", "{}", 1), 3).alias("before"),
        render_template(col("format"), 4).alias("value"),
        render_template(substring_index("sentence", "{}", -1), 5).alias("after"),
    )
    spans_sql = "if(personal, array(struct(length(before) AS start, length(before) + length(value) AS end)), array())"
    return rendered_df.selectExpr(
        "concat(before, value, after) AS text", f"{spans_sql} AS spans", "format"
    )


def _random_index(num_choices: Column | int, *salts: Column) -> Column:
    """Return a deterministic index in [0, num_choices) by hashing the row id and salts."""
    return pmod(xxhash64("id", *salts), lit(num_choices)).cast("int")


def _random_choice(options: tuple[str, ...], *salts: int) -> Column:
    return _array_literal(options)[_random_index(len(options), *map(lit, salts))]


def _array_literal(entries: Iterable[str]) -> Column:
    return split(lit("\n".join(entries)), "\n")
