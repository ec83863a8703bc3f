"""Amount jobs over ``user_amounts`` (seq, user, amount), seq being arrival order.

Users are exact strings (case and spaces matter); a null user is one group. Sums are
64-bit; a null amount adds nothing but still yields its row where rows are per input.
"""

from __future__ import annotations

import hmac
import operator
import re
from collections.abc import Callable
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from rivulet.operators.alerts import key_text
from rivulet.operators.callers import value_function
from rivulet.operators.counts import total_by
from rivulet.operators.reduce import running_reduce
from rivulet.operators.scan import running_aggregate
from rivulet.plans.results import persist_result
from rivulet.sources.tables import read_table

GLOBAL_RUNNING_SUM_SQL = """
SELECT seq, amount,
       sum(coalesce(amount, 0)::BIGINT) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING)::BIGINT
         AS running_sum
FROM user_amounts
"""

USER_RUNNING_TOTAL_SQL = """
WITH r AS (
  SELECT seq, "user",
         sum(coalesce(amount, 0)::BIGINT) OVER (PARTITION BY "user" ORDER BY seq
                                                ROWS UNBOUNDED PRECEDING)::BIGINT AS total
  FROM user_amounts)
SELECT seq, "user", total,
       'User: ' || coalesce("user", 'null') || ', Total: ' || total::VARCHAR AS message
FROM r
"""

USER_AMOUNT_TOTALS_SQL = """
SELECT "user", sum(amount)::BIGINT AS total, count(*)::BIGINT AS row_count
FROM user_amounts GROUP BY "user"
"""

# The running reduce job's default function is addition, so its SQL is a running sum
# that stays null until a user's first non-null amount.
USER_RUNNING_REDUCE_SQL = """
SELECT seq, "user", amount,
       sum(amount::BIGINT) OVER (PARTITION BY "user" ORDER BY seq
                                 ROWS UNBOUNDED PRECEDING)::BIGINT AS reduced
FROM user_amounts
"""

USER_RUNNING_MAX_SQL = """
SELECT seq, "user", amount,
       max(amount) OVER (PARTITION BY "user" ORDER BY seq ROWS UNBOUNDED PRECEDING) AS reduced
FROM user_amounts
"""

# DuckDB has no keyed hash, so HMAC-SHA-256 is put together from two plain ones: the key
# 'sample-key' combined with the inner and the outer pad of 64 bytes.
PSEUDONYMOUS_AMOUNTS_SQL = """
WITH k AS (SELECT rpad(hex('sample-key'::BLOB), 128, '0') AS key),
p AS (SELECT string_agg(printf('%02X', xor(('0x' || key[2*i+1:2*i+2])::INT, 54)), '' ORDER BY i) AS inside,
             string_agg(printf('%02X', xor(('0x' || key[2*i+1:2*i+2])::INT, 92)), '' ORDER BY i) AS outside
      FROM k, range(64) r(i)),
u AS (SELECT seq, lower(trim("user", ' ')) AS id, amount FROM user_amounts)
SELECT seq, sha256(unhex(outside || sha256(unhex(inside || hex(id::BLOB))))) AS pseudonym, amount
FROM u, p WHERE regexp_full_match(id, 'user[0-9]+')
"""


def amounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "user_amounts")


def total_message(user: Column | str, total: Column | str) -> Column:
    """'User: <user>, Total: <total>' with 'null' for a null user."""
    t = F.col(total) if isinstance(total, str) else total
    return F.concat(F.lit("User: "), key_text(user), F.lit(", Total: "), t.cast("string"))


def with_global_running_sum(df: DataFrame, *, segments: int | None = None) -> DataFrame:
    """(seq, amount, running_sum) over all rows in seq order."""
    summed = running_aggregate(df.select("seq", "amount"), keys=[], order=["seq"],
                               value=F.col("amount").cast("long"), how="sum",
                               out="running_sum", segments=segments)
    return summed.select("seq", "amount", "running_sum")


def global_running_sum(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, amount, running_sum) over all amounts in arrival order."""
    return with_global_running_sum(amounts(spark, folder))


def with_user_running_total(df: DataFrame, *, segments: int | None = None) -> DataFrame:
    """(seq, user, total, message): the user's total so far at each row."""
    summed = running_aggregate(df.select("seq", "user", "amount"), keys=["user"],
                               order=["seq"], value=F.col("amount").cast("long"),
                               how="sum", out="total", segments=segments)
    return summed.select("seq", "user", "total", total_message("user", "total").alias("message"))


def user_running_total(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, user, total, message) with each user's running total in arrival order."""
    return with_user_running_total(amounts(spark, folder))


def amount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(user, total, row_count) per distinct user."""
    return total_by(amounts(spark, folder), ["user"], "amount")


def user_amount_totals(spark: SparkSession, folder: str) -> DataFrame:
    """(user, total, row_count) per distinct user, written to a result table."""
    return persist_result(amount_totals(spark, folder), "user_amount_totals")


def user_running_reduce(spark: SparkSession, folder: str,
                        fn: Callable[[Any, Any], Any] = operator.add) -> DataFrame:
    """(seq, user, amount, reduced): ``fn`` folded over the user's amounts so far.

    ``fn`` must be associative; each user's first amount passes through unchanged, and
    null amounts are skipped (reduced stays null until the user's first amount).
    """
    df = amounts(spark, folder).select("seq", "user", F.col("amount").cast("long").alias("amount"))
    reduced = running_reduce(df, keys=["user"], order="seq", value="amount", fn=fn,
                             value_type=LongType(), out="reduced")
    return reduced.select("seq", "user", F.col("amount").cast("int").alias("amount"), "reduced")


def user_running_max(spark: SparkSession, folder: str) -> DataFrame:
    """(seq, user, amount, reduced): the user's largest amount so far."""
    return user_running_reduce(spark, folder, max).withColumn("reduced", F.col("reduced").cast("int"))


def well_formed(user: str) -> bool:
    """Whether an id is 'user' and digits."""
    return re.fullmatch("user[0-9]+", user) is not None


def keyed_pseudonym(key: bytes) -> Callable[[str], str]:
    """A function that replaces ids by names which only holders of ``key`` can link to them."""
    return lambda user: hmac.digest(key, user.encode(), "sha256").hex()


def with_pseudonyms(df: DataFrame, pseudonym: Callable[[str], str], valid: Callable[[str], bool] = well_formed) -> DataFrame:
    """(seq, pseudonym, amount) of the rows whose id is ``valid``. Ids that differ only by case
    or outer spaces are one; rows without an id go."""
    user = F.lower(F.trim("user"))
    kept = df.where(value_function(valid, "boolean")(user))
    return kept.select("seq", value_function(pseudonym, "string")(user).alias("pseudonym"), "amount")


def pseudonymous_amounts(spark: SparkSession, folder: str, key: bytes = b"sample-key") -> DataFrame:
    """A copy of the amounts that can be shared, written to a result table. Give a secret ``key``."""
    return persist_result(with_pseudonyms(amounts(spark, folder), keyed_pseudonym(key)), "pseudonymous_amounts")
