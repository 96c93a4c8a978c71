"""People who are probably registered twice: other ids, the same birth date,
nearly the same name.

The names of a birth date are compared with each other, unless the date is
crowded (such as a default one).  Those names are compared by their deletion
neighbourhoods: two names within ``n`` edits become equal once at most ``n``
characters are deleted from each.  The shortened forms are hashed together with
the birth date, so the many people of a common date spread over all tasks, and
only names that share a form are compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridgeline.operators import checked_broadcast
from ridgeline.runtime import stored

#: Names of one birth date that are all compared with each other.  A name has
#: some hundred shortened forms, so these pay off only beyond that.
CROWDED_NAMES = 1000


def shortened(text: Column, deletions: int) -> Column:
    """All forms of ``text`` with at most ``deletions`` characters deleted."""
    forms = F.array(text)

    def without_one(form: Column) -> Column:
        places = F.sequence(F.lit(1), F.greatest(F.length(form), F.lit(1)))
        return F.transform(places, lambda k: F.concat(F.substring(form, F.lit(1), k - 1), F.substring(form, k + 1, F.length(form))))

    for _ in range(deletions):
        forms = F.array_distinct(F.concat(forms, F.flatten(F.transform(forms, without_one))))
    return forms


def neighbouring_names(names: DataFrame, max_edits: int) -> DataFrame:
    """Pairs ``birthdate, name, other`` of names that share a shortened form.

    The forms take many times the room of the names, which Spark's estimate of
    their size does not tell, so they are never broadcast.
    """
    forms = names.select("birthdate", "name", F.explode(shortened(F.col("name"), max_edits)).alias("form"))
    forms = forms.select("birthdate", "name", F.xxhash64("birthdate", "form").alias("form"))
    others = forms.select(F.col("birthdate").alias("_date"), F.col("name").alias("other"), F.col("form").alias("_form"))
    same_form = (F.col("form") == F.col("_form")) & (F.col("birthdate") == F.col("_date")) & (F.col("name") < F.col("other"))
    return forms.hint("merge").join(others.hint("merge"), same_form).select("birthdate", "name", "other").distinct()


def similar_names(names: DataFrame, max_edits: int, crowded_names: int = CROWDED_NAMES) -> DataFrame:
    """Pairs of different names of one birth date: ``birthdate, name, other, edits``.

    ``names`` has distinct rows ``birthdate, name``; ``name`` sorts before ``other``.
    """
    crowded = names.groupBy("birthdate").agg(F.count(F.lit(1)).alias("_names")).filter(F.col("_names") > crowded_names)
    crowded = checked_broadcast(stored(crowded.select("birthdate")))
    few = names.join(crowded, "birthdate", "left_anti")
    others = few.select("birthdate", F.col("name").alias("other"))
    near = (F.col("name") < F.col("other")) & (F.abs(F.length("name") - F.length("other")) <= max_edits)
    pairs = few.hint("merge").join(others.hint("merge"), "birthdate").filter(near)
    pairs = pairs.unionByName(neighbouring_names(names.join(crowded, "birthdate", "left_semi"), max_edits))
    return pairs.withColumn("edits", F.levenshtein("name", "other")).filter(F.col("edits") <= max_edits)


def probable_duplicate_customers(dim_customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Pairs of customer ids: ``customer_id, other_customer_id, edits``, the smaller id first.

    A pair counts when a row of one and a row of the other have the same birth
    date and full names at most ``max_edits`` characters apart (changed, added or
    left out), case and outer spaces aside; ``edits`` is the least such distance.
    Rows without an id, a birth date or one of the names are left out.
    """
    parts = [F.trim(F.lower(F.col(c))) for c in ("first_name", "last_name")]
    complete = F.col("customer_id").isNotNull() & F.col("birthdate").isNotNull() & (parts[0] != "") & (parts[1] != "")
    people = stored(dim_customers.filter(complete).select("customer_id", "birthdate", F.concat_ws(" ", *parts).alias("name")).distinct())
    names = people.select("birthdate", "name").distinct()
    same = names.select("birthdate", "name", F.col("name").alias("other"), F.lit(0).alias("edits"))
    pairs = same.unionByName(similar_names(names, max_edits))

    others = people.select(F.col("customer_id").alias("_id"), "birthdate", F.col("name").alias("other"))
    found = pairs.join(people, ["birthdate", "name"]).join(others, ["birthdate", "other"])
    # equal names meet from both sides, so one order is enough for them
    found = found.filter((F.col("customer_id") < F.col("_id")) | (F.col("edits") > 0) & (F.col("customer_id") != F.col("_id")))
    ids = [F.least("customer_id", "_id").alias("customer_id"), F.greatest("customer_id", "_id").alias("other_customer_id")]
    return found.groupBy(*ids).agg(F.min("edits").cast("int").alias("edits"))
