"""Credentials in texts: a pattern finds candidates, a random forest removes false positives.

The forest looks at a candidate's length, its changes between kinds of characters, how much of it
common words cover, the path it was found under and the words around it.
"""

from __future__ import annotations

from pyspark.ml.classification import RandomForestClassificationModel, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from accessrisk.llm.common import fresh_name, let
from accessrisk.session import materialise

#: A credential's name with the sign that assigns a value to it, as in ``DB_PASSWORD=``, ``"api_key": `` or ``<token>``.
NAME = r"(?i:api[ _-]?key|access[ _-]?key|auth|credential|passphrase|passw|private[ _-]?key|pwd|secret|token)[\w-]{0,20}"
ASSIGNED = NAME + r"[\\\"'`\]]{0,3}\s{0,8}(?:=>|:=|[=:>])\s{0,8}(?:(?i:basic|bearer)\s{1,4})?"
#: A quick test that spares most words the search for a name before them.
SIGN_BEFORE = r"(?<=[=:>][\s\\\"'`]{0,10}|(?i:basic|bearer)\s{1,4}[\\\"'`]{0,2})"
#: What may be a credential. In this order: the lines of a private key; a value assigned to a credential's name, in quotes
#: or not, of any length; a signed web token; a long run of the characters that keys and digests are written in.
#: Repeated groups are possessive, as others need stack space for each repetition.
RUN = "[A-Za-z0-9+/_-]{16,}"
CANDIDATE = "|".join((
    r"(?<=[-\s]|\\[nr])(?<=-[\s\\nr]{0,4})(?<=PRIVATE KEY(?: BLOCK)?-----[\s\\nr]{0,4})(?!\s|\\[nr])(?:(?:\s|\\[nr])*+(?:[A-Z][A-Za-z-]{2,20}: [^\n\\]++"
    r"|[A-Za-z0-9+/]{40,}+={0,2}|=?[A-Za-z0-9+/]++={0,2}(?=(?:\s|\\[nr]){0,4}(?:-----END|=[A-Za-z0-9+/]{4}\s))))++",
    rf"(?<=[\"'`]){SIGN_BEFORE}(?<={ASSIGNED}\\?([\"'`]))(?:(?:(?!\\?\1)\S)++|(?![^\n\"'`]*{RUN})(?:(?!\\?\1)[^\n])++)(?=\\?\1)",
    rf"(?<=[=:>\s])(?=\S){SIGN_BEFORE}(?<={ASSIGNED})(?!{NAME}[\"'`]?[=:]|(?i:basic|bearer)\s)(?:[^\s\"'`<>&,;\\]|&(?![\w-]{{1,40}}=|amp;)|[,;](?=[^\s\"'`]))++",
    r"eyJ[\w-]{8,}+(?:\.[\w-]++)++",
    RUN + r"(?:={1,2}(?![\w\"'`+/-]))?"))
#: How many characters on each side count as neighbouring.
NEAR = 40
#: Frequent words and word endings; a name or a compound word is largely made of such parts.
PARTS = ("about after again all and are been before but can change check class code com config content count data date default "
         "des die eau ent error example file for from function get has have her his http ich image index ing ion keit les like "
         "line list long main ment message name new not number ous out page para path place por que read result sch self set "
         "size some start state string system test text than that the their then there this time tion type ung use user value "
         "ver was when which will with word work www you your").split()
#: Words that go with credentials, with harmless digests and ids, and with made-up values.
CREDENTIAL, HARMLESS, MADE_UP = (
    "api[ _-]?key|auth|bearer|credential|passw|private|pwd|secret|token",
    "checksum|commit|digest|etag|guid|hash|integrity|md5|revision|sha-?[0-9]|uuid",
    "changeme|dummy|example|fake|placeholder|sample|xxxx|your")
FEATURES = ("length", "digits", "capitals", "changes", "distinct", "covered", "marks", "code", "web_token", "credential", "assigned", "quoted",
            "harmless", "made_up", "test_path")


def features(found: DataFrame) -> DataFrame:
    """``found`` with ``FEATURES``, from its ``candidate``, ``before``, ``after`` and ``path``."""
    text, before, path = F.col("candidate"), F.lower("before"), F.lower(F.coalesce("path", F.lit("")))
    length = F.length(text)
    kinds = F.regexp_replace(F.regexp_replace(F.regexp_replace(text, "[a-z]+", "a"), "[A-Z]+", "A"), "[0-9]+", "0")

    def share(pattern: str) -> Column:
        return 1 - F.length(F.regexp_replace(text, pattern, "")) / length

    near = F.concat(before, F.lit(" "), F.lower(text), F.lit(" "), F.lower("after"))
    values = {
        "length": F.least(length, F.lit(200)), "digits": share("[0-9]"), "capitals": share("[A-Z]"),
        "changes": F.length(kinds) / length, "distinct": F.size(F.array_distinct(F.split(text, ""))),
        "covered": 1 - F.length(F.regexp_replace(F.lower(text), "|".join(sorted(PARTS, key=len, reverse=True)), "")) / length,
        "marks": share("[^A-Za-z0-9]"), "code": text.rlike(r"^[$%<{]|[(\[{]|^[A-Za-z_]\w*(\.[A-Za-z_]\w*)++$"), "web_token": text.rlike(r"^eyJ[\w-]+\."),
        "credential": before.rlike(CREDENTIAL), "assigned": before.rlike(r"[=:>]\s*[\"'`]?$|bearer\s+$|key( block)?-----(\s|\\[nr])*$"),
        "quoted": before.rlike("[\"'`]$"),
        "harmless": before.rlike(HARMLESS), "made_up": near.rlike(MADE_UP), "test_path": path.rlike(r"(^|[/_.-])(tests?|docs?|examples?|fixtures?)([/_.-]|$)")}
    return found.select("*", *(values[name].cast("double").alias(name) for name in FEATURES))


def example_findings(spark: SparkSession, rows: int = 6000) -> DataFrame:
    """Labelled findings to learn from where no reviewed ones are at hand.

    The values are digests of row numbers, cut and written as credentials and lookalikes are:
    keys, tokens and short passwords assigned to a name or sent in a header or an address, private
    keys and signed web tokens (``secret`` 1); commit ids, checksums, UUIDs, card numbers, compound
    words, paths, placeholders, certificates, and the words, numbers and code that follow a
    credential's name (``secret`` 0).
    """
    n = F.col("id")
    digest, base64 = F.sha2(n.cast("string"), 256), F.regexp_replace(F.base64(F.unhex(F.sha2(n.cast("string"), 512))), r"\s", "")

    def pick(salt: int, *options: str) -> Column:
        return F.array(*map(F.lit, options))[F.pmod(F.xxhash64(n, F.lit(salt)), F.lit(len(options))).cast("int")]

    size = F.element_at(F.array(*map(F.lit, (20, 24, 32, 40, 64))), (F.pmod(F.xxhash64(n, F.lit(1)), F.lit(5)) + 1).cast("int"))
    hexes, mixed = F.substring(digest, F.lit(1), size), F.substring(base64, F.lit(1), size)
    name = pick(2, "token", "secret", "api_key", "apikey", "password", "auth_token", "client_secret", "private key", "TOKEN", "API-KEY")
    sign, plain = pick(3, " = \"", "=", ": ", ": '", " = '", "=\""), pick(4, "the ", "und ", "with a ", "see ", "le ", "para ", "\n", "| ")
    parts = F.transform(F.sequence(F.lit(1), F.lit(6)), lambda i: F.concat(F.array(*map(F.lit, PARTS))[
        F.pmod(F.xxhash64(n, i), F.lit(len(PARTS))).cast("int")], pick(5, "", "", "", "_", "-", "/")))
    joined = F.array_join(parts, "")
    letters = F.translate(digest, "0123456789", "ghiklmnors")
    word = lambda salt: pick(salt, *(p for p in PARTS if len(p) > 3))
    password = F.concat(F.translate(word(13), "aeio", "4310"), pick(14, "&", "!", "#", "$", "-", "", "."), word(15), pick(16, "3", "!7", "99", "#1", "2024", "*5"))
    short = F.translate(F.substring(base64, F.lit(1), (F.lit(6) + F.pmod(F.xxhash64(n, F.lit(17)), F.lit(9))).cast("int")), "+/AbCd", "!#%&*?")
    secret_name = F.concat(plain, pick(18, "password", "passwd", "DB_PASSWORD", "pwd", "secret", "token", "PASSWORD", "api_key"), sign)
    setting = F.concat(pick(19, "export ", "\n", "?", "&", "https://example.com/x?"), pick(20, "API_KEY=", "access_token=", "SECRET_KEY=", "auth_token=", "AWS_SECRET_ACCESS_KEY="))
    web = F.translate(base64, "+/=", "-_")
    web_token = F.concat(F.lit("eyJ"), F.substring(web, 1, 33), F.lit(".eyJ"), F.substring(web, 20, 50), F.lit("."), F.substring(web, 40, 43))
    line, block = F.substring(base64, 1, 64), F.concat(F.substring(base64, 1, 64), F.lit("\n"), F.substring(F.reverse(base64), 5, 64), F.lit("\n"), F.substring(base64, 9, 50))
    code = pick(21, "getpass.getpass()", "os.environ[", "request.headers.get(", "${PASSWORD}", "$TOKEN", "None", "null", "string", "str", "true", "4096", "512",
                "1", "self.token", "config.password", "<password>", "********", "required", "password", "{{secret}}", "process.env.API_KEY", "settings.SECRET_KEY")
    loose = F.concat(plain, name, pick(22, ": ", " = ", "=", ":"))
    kinds = [
        (1, password, secret_name), (1, short, secret_name), (1, hexes, setting), (1, mixed, setting),
        (1, web_token, F.concat(plain, pick(23, "", "Authorization: Bearer ", "token = \"", "jwt "))),
        (1, block, F.concat(F.lit("-----BEGIN "), pick(24, "", "RSA ", "EC ", "OPENSSH "), F.lit("PRIVATE KEY-----\n"))),
        (0, code, loose), (0, word(25), loose), (0, F.upper(joined), plain),
        (0, line, F.concat(pick(26, "-----BEGIN CERTIFICATE-----", "-----BEGIN PUBLIC KEY-----", "base64,"), F.lit("\n"))),
        (0, line, F.concat(F.substring(F.reverse(base64), 5, 39), F.lit("\n"))),
        (1, hexes, F.concat(plain, name, sign)), (1, mixed, F.concat(plain, name, sign)), (1, F.upper(hexes), F.concat(plain, name, sign)),
        (1, mixed, F.concat(plain, F.lit("Authorization: Bearer "))),
        (0, F.substring(digest, 1, 40), F.concat(pick(6, "commit ", "revision ", "sha1: ", "merge commit "))),
        (0, digest, pick(7, "sha256: ", "checksum = ", "integrity=\"", "digest: ")),
        (0, F.regexp_replace(F.substring(digest, 1, 32), "^(.{8})(.{4})(.{4})(.{4})", "$1-$2-$3-$4-"), pick(8, "uuid: ", "id = ", "guid=\"", "session ")),
        (0, F.lpad(F.conv(F.substring(digest, 1, 13), 16, 10), 16, "4"), F.concat(plain, pick(9, "", "card ", "number: ", "no. "))),
        (0, joined, plain), (0, joined, F.concat(plain, name, sign)), (0, F.substring(letters, 1, 20), plain),
        (0, F.concat(pick(10, "your_", "example-", "dummy_", "xxxxxxxx"), joined), F.concat(name, sign))]
    kind = F.pmod(n, F.lit(len(kinds)))
    fields = [F.struct(F.lit(label).alias("secret"), value.alias("candidate"), before.alias("before")) for label, value, before in kinds]
    chosen = F.array(*fields)[kind.cast("int")]
    return (spark.range(rows).select(chosen.alias("x"), pick(11, "\"", "'", " ", "\n", ", ", "").alias("after"),
                                     pick(12, "src/app.py", "conf/prod.env", "web", "notes", "tests/data").alias("path"))
            .select("x.*", "after", "path").where((F.length("candidate") >= 16) | F.col("before").rlike(f"{ASSIGNED}[\"'`]?$")))


def fit(findings: DataFrame, trees: int = 40, depth: int = 8, most_rows: int = 100_000, seed: int = 7) -> RandomForestClassificationModel:
    """A forest from reviewed findings: ``candidate``, ``before``, ``after``, ``path`` and ``secret`` (1 or 0).

    Of more than ``most_rows`` findings about that many are drawn, by a hash of their content, so the
    same findings give the same forest. Both labels must occur.
    """
    rows = materialise(features(findings.where("secret is not null and candidate is not null").fillna("", ["before", "after"])), "findings")
    share = min(1.0, most_rows / max(rows.count(), 1))
    drawn = rows.where(F.pmod(F.xxhash64("candidate", "before", "after"), F.lit(1 << 20)) < int(share * (1 << 20)))
    forest = RandomForestClassifier(featuresCol="looks", labelCol="secret", numTrees=trees, maxDepth=depth, seed=seed)
    return forest.fit(_assembled(drawn))


def _assembled(found: DataFrame) -> DataFrame:
    return VectorAssembler(inputCols=list(FEATURES), outputCol="looks").transform(found)


def _candidates(text: Column) -> Column:
    """Each candidate of a text with its ``place`` among them and the ``NEAR`` characters on each side."""
    text, near = F.coalesce(text, F.lit("")), F.lit(NEAR)
    parts = F.struct(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)).alias("found"), F.split(text, CANDIDATE).alias("gaps"))

    def with_ends(p: Column) -> Column:
        # a candidate has a character at least, so NEAR candidates with their gaps always reach far enough
        return F.struct(p["found"].alias("found"), p["gaps"].alias("gaps"),
                        F.transform(p["found"], lambda x, i: F.right(F.concat(F.right(F.get(p["gaps"], i), near), x), near)).alias("tails"),
                        F.transform(p["found"], lambda x, i: F.left(F.concat(x, F.left(F.get(p["gaps"], i + 1), near)), near)).alias("heads"))

    def placed(p: Column) -> Column:
        return F.transform(p["found"], lambda x, i: F.struct(
            i.alias("place"), x.alias("candidate"),
            F.right(F.concat(F.array_join(F.slice(p["tails"], F.greatest(i - NEAR + 1, F.lit(1)), F.least(i, near)), ""),
                             F.right(F.get(p["gaps"], i), near)), near).alias("before"),
            F.left(F.concat(F.left(F.get(p["gaps"], i + 1), near), F.array_join(F.slice(p["heads"], i + 2, near), "")), near).alias("after")))

    return let(parts, lambda p: let(with_ends(p), placed))


def _judged(found: DataFrame, model: RandomForestClassificationModel) -> DataFrame:
    """``found`` with ``score``, the forest's probability of a secret, and ``secret``."""
    scored = model.transform(_assembled(features(found)))
    return scored.select(*found.columns, vector_to_array("probability")[1].alias("score"), (F.col("prediction") == 1).alias("secret"))


def _spread(documents: DataFrame, key: Column, text_col: str, path_col: str) -> DataFrame:
    """One row for each candidate: ``key``, ``path``, ``place``, ``candidate``, ``before`` and ``after``."""
    return documents.select(key.alias("key"), F.col(path_col).cast("string").alias("path"), F.explode(
        _candidates(F.col(text_col))).alias("found")).select("key", "path", "found.*")


def find_secrets(documents: DataFrame, model: RandomForestClassificationModel, text_col: str = "text",
                 path_col: str = "source", id_col: str = "doc_id") -> DataFrame:
    """Every candidate of every document: its id, ``place``, ``candidate``, ``score`` and ``secret``.

    ``place`` counts the candidates of a text from 0. Texts without one, empty and null texts give
    no row; repeated rows give repeated results; a null path counts as empty.
    """
    found = _judged(_spread(documents, F.col(id_col), text_col, path_col), model)
    return found.select(F.col("key").alias(id_col), "place", "candidate", "score", "secret")


def redact_secrets(documents: DataFrame, model: RandomForestClassificationModel, mark: str = "[secret]",
                   text_col: str = "text", path_col: str = "source", length_col: str | None = None) -> DataFrame:
    """``documents`` with every secret in their texts replaced by ``mark``; all else stays as it is.

    ``length_col`` names a column with the text's length, which is set anew where the text changes.
    Copies of a text under one path are judged once. Null and empty texts stay as they are.
    """
    digest = F.sha2(F.concat(F.coalesce(F.col(path_col).cast("string"), F.lit("")), F.lit("\n"), F.coalesce(F.col(text_col), F.lit(""))), 256)
    judged = _judged(_spread(documents, digest, text_col, path_col), model)
    key, verdicts = (fresh_name(documents.columns, name) for name in ("key", "verdicts"))
    holding = materialise(judged.groupBy(F.col("key").alias(key)).agg(
        F.sort_array(F.collect_set(F.struct("place", "secret"))).alias(verdicts), F.max("secret").alias("any"))
        .where("any").drop("any"), "secrets")
    text = F.col(text_col)
    words = F.zip_with(F.regexp_extract_all(text, F.lit(CANDIDATE), F.lit(0)), F.col(verdicts),
                       lambda word, verdict: F.when(verdict["secret"], F.lit(mark)).otherwise(word))
    clean = F.array_join(F.zip_with(F.split(text, CANDIDATE), words, lambda gap, word: F.concat(gap, F.coalesce(word, F.lit("")))), "")
    changed = {text_col: F.when(F.col(verdicts).isNull(), text).otherwise(clean)}
    joined = documents.withColumn(key, digest).join(holding, key, "left").withColumns(changed)
    if length_col:
        joined = joined.withColumn(length_col, F.when(F.col(verdicts).isNull(), F.col(length_col)).otherwise(F.length(text_col)))
    return joined.select(*documents.columns)
