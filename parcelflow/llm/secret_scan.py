"""Finding and masking secrets in texts, with a random forest against false alarms.

A pattern finds every string that could be a secret: values assigned to a name
for secrets, passwords in addresses, and long strings with a digit. Most such
strings are something else, such as addresses, paths, numbers and names. A random forest tells them apart by the
string's length, the changes between kinds of characters in it, how much of it
is common words, whether it belongs to a path or address, and the words around
it. It is trained on labelled findings.

Everything is Spark SQL and MLlib; no text leaves the JVM.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.session import new_work_dir

#: Characters before and after a candidate that count as its surroundings.
AROUND = 48
MASK = "[SECRET]"
#: Labelled findings to train on, at most.
LABELLED_SAMPLE = 20_000
#: Words with such a share of all words around candidates are common. There can't be more than 1 / COMMON_SHARE.
COMMON_SHARE = 1e-4
SECRET_FROM = 0.5

#: Names that secrets are assigned to.
KEY_NAMES = r"(?i)(secret|token|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|auth|bearer)"
_SECRET_NAME = r"(?i:secret|token|passw|passphrase|pwd|api.?key|access.?key|private.?key|credential|auth(?!or\b|ors\b)|bearer)"
#: What could be a secret: a private key; the content of a tag, or any value, with such a name; a password after a user's
#: name, as an option of a command or before the host of an address; and every run of 16 or more characters with a digit
#: among them. In each pair the first group stands before the candidate.
_KEY_BLOCK = r"(-----BEGIN [A-Z0-9 ]*PRIVATE KEY[A-Z ]*-----)([^-]++(?:-[^-]++)*+)(?=-----END)"
_TAG = rf"(<[A-Za-z0-9_.:-]*?{_SECRET_NAME}[A-Za-z0-9_.:-]*+>)([^<>\x00-\x1f]++)(?=</)"
_NAME = rf"(?<![A-Za-z0-9+/_.-])[A-Za-z0-9+/_.-]*?{_SECRET_NAME}[A-Za-z0-9_.-]{{0,64}}+"
_VALUE = r"(?<=\")[^\"\x00-\x1f]++(?=\")|(?<=')[^'\x00-\x1f]++(?=')|(?<![\"'])[^\s\"'\x00-\x1f][^\s\x00-\x1f]*(?<![.,;:!?)\]}\"'])"
_OPTION = r"((?<!\S)(?:-u|--user)[ \t=]*+[\"']?[^\s:\"'@/]++:)([^\s\"'/]++)"
_RUN = r"(?<![A-Za-z0-9+/_.-])(?=[A-Za-z+/_.-]*+[0-9])[A-Za-z0-9+/_.-]{16,}+(?:={1,2}+(?![\"']?[^\s\"',;)\]}<]))?+"
CANDIDATE = (rf"{_KEY_BLOCK}|{_TAG}|({_NAME}[\"']?[ \t]*+(?:=>|:=|[=:])[ \t]*+(?:(?i:bearer|basic)[ \t]+)?[\"']?)({_VALUE})"
             rf"|{_OPTION}|(://[^\s/:@]{{0,256}}:)([^\s/\x00-\x1f]+(?=@))|({_RUN})")
_ASSIGNED = r"(?i)(secret|token|passw\w*|pwd|key|credentials?|auth\w*|bearer)[\"']?\s*([=:]|=>)?\s*[\"']?$"
#: The end of an assignment to such a name, and of the user's name in an address.
_SET = KEY_NAMES + r"[\w.-]*([\"']?[ \t]*(=>|:=|[=:])[ \t]*((bearer|basic)[ \t]+)?[\"']?|[\w.:-]*>| KEY[A-Z ]*-----)$"
_USER = r"://[^\s/:@]*:$"
_LOGIN = r"(?<!\S)(-u|--user)[ =]?[\"']?[^\s:\"'@/]+:$"
#: Values that stand for another one or say that there is none, and calls.
_NO_VALUE = r"(?i)^(true|false|null|none|nil|undefined|required|optional|x+|[*.]+|[$%]?[{(<\[].*|\$\w+|[\w.]+\(.*)$"
_FORMAT = r"^(AKIA[A-Z0-9]{16}|gh[pousr]_[A-Za-z0-9]{36,}|xox[abpr]-[A-Za-z0-9-]{20,}|sk_live_[A-Za-z0-9]{20,}|eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_.-]+)$"

FEATURES = ["length", "changes", "digits", "capitals", "different", "dots_and_slashes", "common", "in_address", "named", "assigned", "quoted", "set", "password_in_address", "no_value", "prose"]


def _count(text: Column, pattern: str) -> Column:
    """How many characters match."""
    return F.length(F.regexp_replace(text, f"[^{pattern}]", ""))


def _parts(text: Column) -> Column:
    """The text cut at its candidates, which are every second part. U+0001 marks the cuts and is doubled before."""
    marked = F.regexp_replace(F.replace(text, F.lit("\x01"), F.lit("\x01\x02")), CANDIDATE, "$1$3$5$7$9\x01\x03$2$4$6$8$10$11\x01\x03")
    return F.split(marked, "\x01\x03")


def candidates(docs: DataFrame) -> DataFrame:
    """Every possible secret: doc_id, place (1 for the first of a text), value, before and after.

    ``docs`` needs doc_id (an integer) and text; other columns are ignored. NULL
    and empty texts have none. The whole text is searched.
    """
    place = F.explode(F.sequence(F.lit(1), F.size("parts") - 2, F.lit(2)))
    part = lambda k: F.element_at("parts", k)
    # Candidates aren't empty, so so many parts hold AROUND characters. A longer part fills them alone.
    near = 2 * AROUND
    before = F.array_join(F.slice("ends", F.greatest(F.col("k") - near + 1, F.lit(1)), F.least(F.col("k"), F.lit(near))), "")
    after = F.array_join(F.slice("starts", F.col("k") + 2, F.lit(near)), "")
    return (docs.select(F.col("doc_id").cast("long"), "text").where(F.col("text").rlike(CANDIDATE))
            .select("doc_id", _parts(F.col("text")).alias("parts"))
            .select("doc_id", "parts", F.transform("parts", lambda p: F.right(F.regexp_replace(p, "[ \t]{2,}+", " "), F.lit(AROUND))).alias("ends"),
                    F.transform("parts", lambda p: F.left(p, F.lit(AROUND))).alias("starts"), place.alias("k"))
            .select("doc_id", ((F.col("k") + 1) / 2).cast("int").alias("place"), part(F.col("k") + 1).alias("value"),
                    F.right(before, F.lit(AROUND)).alias("before"), F.left(after, F.lit(AROUND)).alias("after")))


def common_words(found: DataFrame) -> list[str]:
    """The words that make up at least COMMON_SHARE of all words around candidates, if they are there more than twice."""
    words = found.select(F.explode(F.regexp_extract_all(F.lower(F.concat_ws(" ", "before", "after")), F.lit("[a-z]{3,}"), 0)).alias("word"))
    counts = words.groupBy("word").count().checkpoint()
    total = counts.agg(F.sum("count")).first()[0] or 0
    return [r.word for r in counts.where((F.col("count") > 2) & (F.col("count") >= COMMON_SHARE * total)).orderBy("word").collect()]


def _in_user_part() -> Column:
    """Whether it follows a user's name, in an address or as an option. Numbers there are ports and group ids."""
    option = F.col("before").rlike(_LOGIN) & ~F.col("value").rlike("^[0-9]+$")
    return F.col("before").rlike(_USER) & F.col("after").startswith("@") | option


def _like_prose() -> Column:
    """Whether a colon and a plain word follow the name, as in "Password: required"."""
    return F.col("before").rlike(":[ \\t]+$") & F.col("value").rlike("^[A-Za-z]?[a-z]*$")


def with_features(found: DataFrame, words: list[str]) -> DataFrame:
    """Add the columns that the forest looks at."""
    value, size = F.col("value"), F.length("value")
    kinds = "(?<=[a-z])(?=[^a-z])|(?<=[A-Z])(?=[^A-Z])|(?<=[0-9])(?=[^0-9])|(?<=[^A-Za-z0-9])(?=[A-Za-z0-9])"
    known = F.filter(F.regexp_extract_all(F.lower(value), F.lit("[a-z]{3,}"), 0), lambda w: w.isin(words) if words else F.lit(False))
    return found.withColumns({
        "length": F.least(size, F.lit(200)).cast("double"),
        "changes": (F.size(F.split(value, kinds)) - 1) / size,
        "digits": _count(value, "0-9") / size,
        "capitals": _count(value, "A-Z") / size,
        "different": F.size(F.array_distinct(F.split(value, ""))) / F.least(size, F.lit(64)),
        "dots_and_slashes": (_count(value, "./") / size),
        "common": F.aggregate(known, F.lit(0), lambda total, w: total + F.length(w)) / size,
        "in_address": (F.col("before").rlike("(://|[@/?&#])[^ ]*$") | F.col("after").rlike("^[@:?&#]")).cast("double"),
        "named": F.col("before").rlike(KEY_NAMES).cast("double"),
        "assigned": F.col("before").rlike("[=:]\\s*[\"']?$").cast("double"),
        "set": F.col("before").rlike(_SET).cast("double"),
        "password_in_address": _in_user_part().cast("double"),
        "no_value": value.rlike(_NO_VALUE).cast("double"),
        "prose": _like_prose().cast("double"),
        "quoted": (F.col("before").rlike("[\"'`]$") & F.col("after").rlike("^[\"'`]")).cast("double"),
    })


def _clear_label() -> Column:
    """1 for a plain secret, 0 for what is plainly something else, NULL where it isn't clear."""
    value = F.col("value")
    mixed = (_count(value, "0-9") >= 3) & (_count(value, "A-Za-z") >= 3) & ~value.contains("/")
    number = value.rlike("^[0-9._/=+-]+$") & ~F.col("before").rlike("(?i)(passw|pwd|passphrase)")
    given = F.col("before").rlike(_SET) & ~F.col("before").rlike("://[^ ?&]*$") & ~number & ~value.rlike(_NO_VALUE) & ~_like_prose()
    secret = value.rlike(_FORMAT) | (F.col("before").rlike(_ASSIGNED) & mixed) | given | _in_user_part()
    other = value.rlike(_NO_VALUE) | _like_prose() | value.rlike("^[0-9._/=+-]+$") | F.col("after").startswith("@") | F.col("before").rlike("://[^ ]*$") | ~F.col("before").rlike(KEY_NAMES)
    return F.when(secret, 1.0).when(other, 0.0)


def label_clear_cases(found: DataFrame) -> DataFrame:
    """Findings whose nature is plain, with a label: 1 for a secret, 0 for something else.

    Secrets are strings in a known format of keys, passwords in addresses, and
    values that are assigned to a name for secrets. Numbers, addresses, paths,
    plain words after a colon, stand-ins for a value and strings without such a
    name nearby are something else. Use this where nobody has labelled findings
    by hand.
    """
    return found.withColumn("label", _clear_label()).where("label IS NOT NULL")


def train(labelled: DataFrame, words: list[str]) -> PipelineModel | None:
    """A forest from findings with a label (1.0 for secrets, 0.0 for others); None unless there are both.

    Takes at most LABELLED_SAMPLE of each label, chosen by a hash.
    """
    order = [F.xxhash64("value", "before"), F.col("value"), F.col("before")]
    rows = with_features(labelled.select("value", "before", "after", "label"), words)
    rows = (rows.where("label = 1").orderBy(*order).limit(LABELLED_SAMPLE)
            .unionByName(rows.where("label = 0").orderBy(*order).limit(LABELLED_SAMPLE))).select("label", *FEATURES).checkpoint()
    counts = {r["label"]: r["count"] for r in rows.groupBy("label").count().collect()}
    if len(counts) < 2:
        return None
    weight = F.when(F.col("label") == 1, sum(counts.values()) / counts[1.0]).otherwise(sum(counts.values()) / counts[0.0])
    forest = RandomForestClassifier(numTrees=30, maxDepth=6, seed=7, weightCol="weight", featureSubsetStrategy="sqrt",
                                    minInstancesPerNode=1, minWeightFractionPerNode=0.001)
    path = new_work_dir(labelled.sparkSession, "forest")
    Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), forest]).fit(rows.withColumn("weight", weight)).save(path)
    # As fitted, it holds on to the session through its training summary, and tasks could not always be sent with it.
    return PipelineModel.load(path)


def judge(found: DataFrame, model: PipelineModel | None, words: list[str]) -> DataFrame:
    """Findings with probability and secret. Without a model only plain secrets count."""
    names = ["doc_id", "place", "value", "before", "after"]
    if model is None:
        return found.select(*names, F.coalesce(_clear_label(), F.lit(0.0)).alias("probability"), F.coalesce(_clear_label() == 1, F.lit(False)).alias("secret"))
    scored = model.transform(with_features(found.select(*names), words))
    probability = vector_to_array("probability")[1]
    return scored.select(*names, probability.alias("probability"), (probability >= SECRET_FROM).alias("secret"))


def find_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """All candidates of the texts with the forest's verdict.

    ``labelled`` has findings (value, before, after) with a label; without it,
    the clear cases among the candidates are the teachers.
    """
    found = candidates(docs).checkpoint()
    words = common_words(found)
    return judge(found, train(labelled or label_clear_cases(found), words), words)


def mask_secrets(docs: DataFrame, labelled: DataFrame | None = None) -> DataFrame:
    """The rows of ``docs``, with all their columns, with MASK in the place of every secret.

    ``n_chars``, if there is such a column, is brought up to date in changed
    rows. Rows without a doc_id are matched by their text.
    """
    if not docs.columns:
        return docs
    row = F.xxhash64("doc_id", "text")
    keyed = docs.select(row.alias("doc_id"), "text")
    secrets = (find_secrets(keyed, labelled).where("secret").groupBy(F.col("doc_id").alias("row_key"))
               .agg(F.collect_set("place").alias("places")))
    has = F.col("text").rlike(CANDIDATE)
    # Only texts with candidates take part in the join.
    rows = docs.where(has).select(F.struct(*docs.columns).alias("row"), row.alias("row_key")).join(secrets, "row_key", "left")
    text, places = F.col("row.text"), F.col("places")
    hidden = F.transform(_parts(text), lambda part, k: F.when((k % 2 == 1) & F.array_contains(places, ((k + 1) / 2).cast("int")), MASK).otherwise(part))
    clean = F.when(places.isNull(), text).otherwise(F.replace(F.array_join(hidden, ""), F.lit("\x01\x02"), F.lit("\x01")))
    out = {name: F.col("row")[name] for name in docs.columns} | {"text": clean}
    if "n_chars" in out:
        out["n_chars"] = F.when(places.isNull(), out["n_chars"]).otherwise(F.length(clean).cast(docs.schema["n_chars"].dataType))
    return docs.where(~F.coalesce(has, F.lit(False))).unionByName(rows.select(*(c.alias(name) for name, c in out.items())))
