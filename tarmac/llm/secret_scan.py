"""Find credentials in texts and tell them from harmless look-alikes with a random forest.

Candidates are unbroken runs of 16 or more letters, digits and ``+/_-`` with a digit; ``=`` ends the name
before a value, and belongs to a candidate only as padding at its end.
Most are checksums, identifiers, file names or numbers.  The forest looks at a candidate's length,
the transitions between kinds of characters, how much of it common word parts
cover, whether it starts like a provider's keys or is part of a path, and the words before it.
It is trained on the candidates of labelled lines.

Everything runs as DataFrame expressions and Spark's own learner.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Pipeline
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.llm.storage import stored

_RUN_STARTS = r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]{0,80}[0-9])(?=[A-Za-z0-9+/_-]{16})"
_RUN = r"[A-Za-z0-9+/_-]{16,}+(?:={1,2}(?![A-Za-z0-9+/_=-]))?"
#: Groups: the text since the last candidate, up to 40 characters of the line before this one, and the candidate.
_FOUND = rf"(?s)\G(.*?){_RUN_STARTS}(?<=((?:^|\n)[^\n]{{0,39}}|[^\n]{{40}}))({_RUN})"
MASK = "[secret]"

# Parts of common English words and of file and variable names.
_WORD_PARTS = (
    "about above after again before being between could every first from have into other over person place "
    "right should some state still that their there these they thing think this those time under what when where which "
    "while with work world would year user name file path image index test data main page list item order version build "
    "release report source style script module config backup photo video final draft the and ing tion ment ness able"
).split()
# Words that announce a credential, and words that announce something harmless.
_SECRET_WORDS = "token|secret|passw|pwd|credential|api.?key|access.?key|private.?key|auth|bearer|signature.?key"
_HARMLESS_WORDS = "commit|sha|md5|checksum|digest|integrity|uuid|guid|revision|order|invoice|isbn|tracking|serial|build|etag|file|image|path|href|src|https?:|card|account"
# What keys of well-known providers start with.
_KEY_STARTS = "^(gh[opusr]_|github_pat_|glpat-|(sk|pk|rk|key)[_-](live|test|proj)[_-]|A[KS]IA[0-9A-Z]{16}$|AIza|xox[abeoprs]-|npm_|hf_|pypi-)"

FEATURES = {
    "length": lambda c, b: F.length(c),
    "digits": lambda c, b: F.regexp_count(c, F.lit("[0-9]")) / F.length(c),
    "capitals": lambda c, b: F.regexp_count(c, F.lit("[A-Z]")) / F.length(c),
    "transitions": lambda c, b: F.regexp_count(
        c, F.lit("(?<=[a-z])(?=[A-Z0-9])|(?<=[A-Z])(?=[0-9])|(?<=[0-9])(?=[A-Za-z])|(?<=[A-Z])(?=[a-z])")
    ) / F.length(c),
    "distinct": lambda c, b: F.size(F.array_distinct(F.split(c, ""))) / F.length(c),
    "word_cover": lambda c, b: 1 - F.length(F.regexp_replace(F.lower(c), "|".join(_WORD_PARTS), "")) / F.length(c),
    "separators": lambda c, b: F.regexp_count(c, F.lit("[/_-]")),
    "in_path": lambda c, b: (c.contains("/") | b.rlike(r"[/.\\]$")).cast("int"),
    "secret_word": lambda c, b: F.lower(b).rlike(_SECRET_WORDS).cast("int"),
    # The nearer word counts: "the auth fix in commit" announces a commit, "https://example.org/?token=" a token.
    "secret_nearer": lambda c, b: F.lower(b).rlike(f"(?s)({_SECRET_WORDS})(?!.*({_HARMLESS_WORDS}))").cast("int"),
    "key_start": lambda c, b: c.rlike(_KEY_STARTS).cast("int"),
    "harmless_word": lambda c, b: F.lower(b).rlike(_HARMLESS_WORDS).cast("int"),
    "assigned": lambda c, b: b.rlike("""[=:]\\s*["']?$""").cast("int"),
}


def candidates(text: Column) -> Column:
    """An array of ``candidate, before, start``: each run, up to 40 characters of its line before it, and its 0-based place."""
    gap, before, run = (F.regexp_extract_all(text, F.lit(_FOUND), F.lit(k)) for k in (1, 2, 3))
    # Each candidate starts where the one before it ended, and the text between them.
    ends = F.aggregate(
        F.arrays_zip(gap.alias("gap"), run.alias("run")),
        F.array(F.lit(0)),
        lambda ends, x: F.array_append(ends, F.element_at(ends, -1) + F.length(x["gap"]) + F.length(x["run"])),
    )
    found = F.arrays_zip(run.alias("candidate"), before.alias("before"), F.slice(ends, 2, F.size(run)).alias("end"))
    return F.transform(
        found,
        lambda x: F.struct(x["candidate"], F.ltrim(x["before"], F.lit("\n")).alias("before"), (x["end"] - F.length(x["candidate"])).alias("start")),
    )


def labelled_findings(spark: SparkSession, n: int = 12000) -> DataFrame:
    """``candidate, before, start, label`` (1 secret): the candidates of lines made by rule, about half of which hold a secret.

    Secrets are random hex and base64 after a word or name that announces them, and prefixed keys anywhere; look-alikes are
    checksums, identifiers, numbers, paths and names in their usual surroundings, some of them near words that
    announce secrets.  None is a real credential.
    """
    i = F.col("id")

    def pick(values: list[str | Column], by: str) -> Column:
        values = [v if isinstance(v, Column) else F.lit(v) for v in values]
        return F.element_at(F.array(*values), (F.pmod(F.hash(i, F.lit(by)), F.lit(len(values))) + 1).cast("int"))

    hex_, md5, b64 = F.sha1(i.cast("string")), F.md5(i.cast("string")), F.base64(F.unhex(F.sha2(i.cast("string"), 256)))
    word, short = F.translate(b64, "+/=", "xyz"), F.substring(hex_, F.lit(1), (16 + i % 13).cast("int"))
    uuid = F.regexp_replace(md5, "(.{8})(.{4})(.{4})(.{4})(.{12})", "$1-$2-$3-$4-$5")
    number = F.rpad(F.abs(F.xxhash64(i)).cast("string"), 16, "7")
    join = pick(["_", "-", "/", ""], "join")
    names = F.concat(*[x for k in "abcd" for x in (pick(_WORD_PARTS, k), join)], F.pmod(i, F.lit(2030)).cast("string"))
    lead = pick(
        ["", "", "the ", "of it ", "set ", "und ", "est ", "export ", "https://example.org/?page=2&", "after this commit: ", "in the build file, ", "the auth fix, ", "password reset: "],
        "lead",
    )
    announced = pick(
        ['token = "', "token=", "api_key: ", "password=", "passwd: ", "SECRET_KEY='", "API_KEY=", "AWS_SECRET_ACCESS_KEY=", "S3_BUCKET_1_SECRET_KEY=", "DB_PASSWORD=",
         '"client_secret": "', "access_token=", "auth token ", "Authorization: Bearer ", 'access key "'],
        "announced",
    )
    prefixed = F.concat(
        pick(["ghp_", "gho_", "sk_live_", "key_live_", "sk-proj-", "glpat-", "xoxb-", "AIza", "npm_", "hf_"], "prefix"), F.substring(word, 1, 36)
    )
    prefixed = pick([prefixed, prefixed, prefixed, F.concat(F.lit("AKIA"), F.upper(F.substring(word, 1, 16)))], "kind")
    harmless = pick(
        ["commit ", "sha1: ", "sha256=", "uuid ", "order ", "order number ", "checksum=", "file ", "build ", "image=", "", "", "id=", 'name="', "tracking number ", "see https://example.org/",
         "token fix in commit ", "auth module, revision ", "secret order number ", "password file checksum: "],
        "harmless",
    )
    secret = F.when(F.pmod(F.hash(i), F.lit(3)) == 0, prefixed).otherwise(pick([hex_, md5, short, b64, F.substring(b64, 1, 40), F.substring(word, 1, 32)], "secret"))
    secret_line = F.concat(lead, F.when(secret == prefixed, pick([announced, "", "run it with ", harmless], "bare")).otherwise(announced), secret)
    named = F.concat(pick(["see ", "token_", "secret_", "password_", "auth/", ""], "near"), names)
    plain_line = F.concat(lead, pick([F.concat(harmless, x) for x in (hex_, md5, short, uuid, number, names)] + [named, F.concat(F.lit('integrity="sha256-'), b64)], "plain"))
    end = pick(["", " ", '" ', ", and so on", "."], "end")
    label = i % 2 == 1
    lines = spark.range(n).select(F.concat(F.when(label, secret_line).otherwise(plain_line), end).alias("line"), F.when(label, secret).alias("secret"))
    found = lines.select("secret", F.explode(candidates(F.col("line"))).alias("found"))
    return found.select("found.*", F.coalesce(F.col("found.candidate") == F.col("secret"), F.lit(False)).cast("double").alias("label"))


def _features(findings: DataFrame) -> DataFrame:
    made = {f"feature_{name}": f(F.col("candidate"), F.col("before")).cast("double") for name, f in FEATURES.items()}
    return findings.withColumns(made)


def train(findings: DataFrame, trees: int = 40, depth: int = 7) -> PipelineModel:
    """A random forest for labelled findings (``candidate, before, label``)."""
    assemble = VectorAssembler(inputCols=[f"feature_{n}" for n in FEATURES], outputCol="features")
    forest = RandomForestClassifier(numTrees=trees, maxDepth=depth, seed=11, featureSubsetStrategy="0.5")
    return Pipeline(stages=[assemble, forest]).fit(_features(findings))


def find_secrets(docs: DataFrame, model: PipelineModel) -> DataFrame:
    """``doc_id, text_hash, secret, start, probability``: every place of every secret of a text.

    ``start`` is a 0-based character.  What is a secret at one place is one wherever the text
    repeats it.  Null and empty texts have none.
    """
    found = docs.where(F.col("text").rlike(_RUN_STARTS)).select("doc_id", F.xxhash64("text").alias("text_hash"), F.explode(candidates(F.col("text"))).alias("found"))
    found = found.select("doc_id", "text_hash", "found.*")
    scored = model.transform(_features(found)).withColumn("chance", F.element_at(vector_to_array("probability"), 2))
    secrets = scored.groupBy("doc_id", "text_hash", F.col("candidate").alias("secret")).agg(
        F.collect_set("start").alias("starts"), F.max("chance").alias("probability")
    )
    return secrets.where("probability > 0.5").select("doc_id", "text_hash", "secret", F.explode("starts").alias("start"), "probability")


def mask_secrets(spark: SparkSession, docs: DataFrame, data_dir: str | None = None) -> DataFrame:
    """``docs`` with every secret replaced by ``MASK``; ``n_chars``, if there, follows the new text."""
    found = find_secrets(docs, train(labelled_findings(spark)))
    found = found.groupBy(F.col("doc_id").alias("found_id"), F.col("text_hash").alias("found_hash")).agg(
        F.sort_array(F.collect_set("secret"), asc=False).alias("found_secrets")
    )
    found = stored(found, "secrets")
    same = docs["doc_id"].eqNullSafe(found["found_id"]) & (F.xxhash64(docs["text"]) == found["found_hash"])
    text = F.aggregate(found["found_secrets"], docs["text"], lambda t, s: F.replace(t, s, F.lit(MASK)))
    clean = {"text": F.when(found["found_secrets"].isNotNull(), text).otherwise(docs["text"])}
    if "n_chars" in docs.columns:
        clean["n_chars"] = F.when(found["found_secrets"].isNotNull(), F.length(text).cast("long")).otherwise(docs["n_chars"])
    return docs.join(found, same, "left").select(*[clean[c].alias(c) if c in clean else docs[c] for c in docs.columns])


def secret_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The secrets in the ``documents`` table, one row for each place, with their digests."""
    found = find_secrets(spark.read.parquet(f"{data_dir}/documents.parquet"), train(labelled_findings(spark)))
    return found.select(
        "doc_id", "start", F.length("secret").alias("length"), F.sha2("secret", 256).alias("secret_sha256"), "probability"
    )
