"""Synthetic labelled sentences for bootstrapping the PII detector when no labelled data is available.

Real PII must not be stored as training data, so the sentences are generated from templates, with hard negatives
such as order numbers, dates and checksums. Extend or replace them with your own labelled texts.
"""

from string import ascii_letters, ascii_lowercase, ascii_uppercase, digits

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfcast.llm.expressions import let
from shelfcast.llm.span_candidates import passes_luhn

# Alphabet for each placeholder. A sampled "*" is dropped, and "!" is the Luhn check digit of the preceding digits.
_PLACEHOLDERS = {
    "#": digits,
    "%": digits + "abcdef",
    "?": ascii_lowercase,
    "*": ascii_lowercase + "*" * 26,
    "^": ascii_uppercase + digits,
    "~": ascii_letters + digits,
}
_DIGESTS = "|".join("%" * (length - 1) + "#" for length in (12, 18, 32, 40))

# Each entry is (PII kind, context prefixes, value templates). The kind is empty for hard negatives.
_FORMATS = (
    (
        "mailbox",
        "|mail |write to |contact: ",
        "?***** at ?******* dot com|?*.?** [at] ?** [dot] org|?**(at)?**.net",
    ),
    (
        "mailbox",
        "mail |write to |contact: |reach ",
        "?******* at ?******.com|?***.?**** at ?******.org",
    ),
    (
        "",
        "|see |it is ",
        "available at ?******.com|look at ?******.org|found at ?***.??***.net|hosted at ?***.io",
    ),
    (
        "telephone",
        "|call |phone: |tel. |fax ",
        "(###) ###-####|###-###-####|###.###.####|(0##) #### ####",
    ),
    (
        "telephone",
        "call me on |phone: |tel. |mobile ",
        "0## #######|0# ## ## ## ##|##########|###-####|0###/######",
    ),
    (
        "",
        "|on |since ",
        "20##-0#-1#|1#.0#.19##|0#/2#/20##|19##-20##|20##0#1#|20## 20## 20##",
    ),
    (
        "",
        "|order |invoice no. |total |ticket |$",
        "#######|########|#########|##########|# ### ###|###.#######",
    ),
    (
        "",
        "part |sku |ref. |order ",
        "###-##-####|###-###-####|###-####|^^^^-####-^^^^|^^##^^####^^##",
    ),
    (
        "",
        "|version |at ",
        "##.###.##.###|#.##.#.####|###.###.###.###|##.##.##.##|#.###.###.#",
    ),
    ("identity", "|ssn |SSN: |social security no. ", "###-##-####"),
    ("identity", "ssn |SSN: |social security no. |tax id ", "#########|### ## ####"),
    (
        "account",
        "|IBAN |account: |pay to ",
        f"DE## #### #### #### #### ##|GB## WEST #### #### #### ##|FR{'#' * 25}",
    ),
    (
        "account",
        "|card |amex |pay with ",
        "37## ###### ####!|34############!|36## ###### ###!",
    ),
    ("account", "card |visa |account no. ", "4###########!|##############"),
    (
        "",
        "|isbn |ISBN: |order ",
        "978##########|978-#-###-#####-#|1############|################|#### #### #### ####",
    ),
    (
        "network",
        "|address |client |from ",
        "2001:db8:%%%%:%%%:%%%%:%%%%:%%:%%%%|fe80::%%%%:%%%%:%%%%|2001:db8::%%%%",
    ),
    ("network", "|mac |address ", "#%:%%:%%:%%:%%:%%"),
    ("", "|at |ratio ", "1#:3#:0#|#:#:#|0#:1#:2#:1#|#:2#:4#"),
    (
        "secret",
        'password=|passwd: |token = "|api_key=|secret: |Bearer ',
        f"{'~' * 12}#|{'~' * 30}#|{_DIGESTS}",
    ),
    ("secret", "|key |use ", f"AKIA{'^' * 15}#|ghp_{'~' * 35}#|sk-{'~' * 31}#"),
    (
        "",
        "|commit |sha1: |md5 |checksum=|uuid ",
        f"{_DIGESTS}|%%%%%%%%-%%%%-4%%%-a%%%-{'%' * 12}",
    ),
    (
        "",
        "|see |file |name=",
        "????-??????-20##|??????_?????_v#|???????????#|IMG_20##0#1#_####|?????#-???????",
    ),
)
_FILLERS = "|????? ??? |?? ??????, ???? |???????. "
_ENDINGS = '|.|, ??? ?????| ???? ??| ??????.|" ???'


def generate_examples(
    spark: SparkSession, num_examples: int = 8000, seed: int = 42
) -> DataFrame:
    """Generate ``text`` and ``spans`` rows for ``fit_span_model``. Output is deterministic for the same arguments."""

    def seeded_hash(*salt: Column | str) -> Column:
        return F.xxhash64(F.lit(seed), "id", *map(F.lit, salt))

    def sample_option(options: Column, salt: str) -> Column:
        return let(
            F.split(options, r"\|"),
            lambda choices: choices[F.pmod(seeded_hash(salt), F.size(choices))],
        )

    def render(templates: Column, salt: str) -> Column:
        def sample_char(placeholder: Column, index: Column) -> Column:
            alphabets = F.create_map(
                *(F.lit(part) for entry in _PLACEHOLDERS.items() for part in entry)
            )
            alphabet = F.coalesce(alphabets[placeholder], placeholder)
            return F.substr(
                alphabet,
                F.pmod(seeded_hash(salt, index), F.length(alphabet)) + 1,
                F.lit(1),
            )

        chars = F.transform(
            F.array_remove(F.split(sample_option(templates, salt), ""), ""), sample_char
        )
        return F.array_join(F.array_remove(chars, "*"), "")

    def with_check_digit(value: Column) -> Column:
        candidates = F.transform(
            F.lit(list(digits)), lambda digit: F.replace(value, F.lit("!"), digit)
        )
        return F.when(
            value.endswith("!"), F.filter(candidates, lambda x: passes_luhn(x))[0]
        ).otherwise(value)

    kind, prefixes, formats = (
        F.lit(list(col))[F.col("id") % len(_FORMATS)]
        for col in zip(*_FORMATS, strict=True)
    )
    parts_df = spark.range(num_examples).select(
        kind.alias("kind"),
        F.concat(
            render(F.lit(_FILLERS), "filler"), sample_option(prefixes, "lead")
        ).alias("before"),
        let(render(formats, "value"), with_check_digit).alias("value"),
        render(F.lit(_ENDINGS), "ending").alias("after"),
    )
    span = F.struct(
        "kind",
        F.length("before").alias("start"),
        (F.length("before") + F.length("value")).alias("end"),
    )
    spans = F.filter(F.array(span), lambda x: x["kind"] != "")
    return parts_df.select(
        F.concat("before", "value", "after").alias("text"), spans.alias("spans")
    )
