"""People behind client ids: shared identities, linked clusters and sex prediction.

Links between client ids are found through shared keys (a phone number, or a name with
a birth date). No pairs of ids are ever listed: each key links its ids through the key
itself, and connected components are found by iterated minimum-label propagation, so a
key shared by thousands of ids costs one aggregate, not a quadratic fan-out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.operators.clients import GUEST_CARD
from tillroll.operators.validate import CLEANED_ROWS_CTE
from tillroll.session import materialize

# A phone number links client ids only with at least this many digits; shorter ones are
# extensions or placeholders.
MIN_LINK_PHONE_DIGITS = 6


def name_key(c: str = "name") -> F.Column:
    """A name compared without case and surrounding spaces."""
    return F.lower(F.trim(F.col(c)))


def shared_identity_clients(cleaned: DataFrame) -> DataFrame:
    """(name, birth date) pairs held by two or more client ids, with the sorted ids."""
    people = cleaned.filter(
        (F.col("client_id") != "") & (F.col("name") != "") & F.col("birthday").isNotNull()
    ).select(name_key().alias("name_key"), "birthday", "client_id").distinct()
    agg = people.groupBy("name_key", "birthday").agg(
        F.count(F.lit(1)).alias("clients"), F.array_sort(F.collect_list("client_id")).alias("client_ids")
    )
    return agg.filter(F.col("clients") >= 2)


def identity_keys(cleaned: DataFrame) -> DataFrame:
    """Distinct (client_id, key) links: phone numbers long enough, and name with birth
    date. The two kinds of key are tagged so they never collide; both come from one
    pass over the rows."""
    phone = F.when(
        F.length("phone_number") >= MIN_LINK_PHONE_DIGITS, F.concat(F.lit("p:"), F.col("phone_number"))
    )
    person = F.when(
        (name_key() != "") & F.col("birthday").isNotNull(),
        F.concat(F.lit("n:"), F.col("birthday").cast("string"), F.lit(":"), name_key()),
    )
    keys = cleaned.filter(F.col("client_id") != "").select(
        "client_id", F.explode(F.array_compact(F.array(phone, person))).alias("key")
    )
    return keys.distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """Label every client id with the smallest id of its component in the bipartite graph
    of ids and keys.

    Each round moves labels id -> key -> id with two grouped minimums, then lets every id
    adopt its label's own label (pointer jumping), which shortens long chains
    geometrically. It stops when no label changes (one count per round). Every round's
    labels are kept in the session's shared checkpoint folder, so a lost executor
    replays one round at most and the plan does not grow with the number of rounds.
    Each round's labels are written once to the shared folder and read back.
    """
    links = materialize(links, "identity-links")
    labels = materialize(links.select("client_id").distinct().withColumn("label", F.col("client_id")), "identity-labels")
    while True:
        key_labels = links.join(labels, "client_id").groupBy("key").agg(F.min("label").alias("key_label"))
        candidates = (
            links.join(key_labels, "key")
            .groupBy("client_id")
            .agg(F.min("key_label").alias("candidate"))
        )
        stepped = labels.join(candidates, "client_id").select(
            "client_id", F.least("label", "candidate").alias("label"), F.col("label").alias("_old")
        )
        hop = stepped.select(F.col("client_id").alias("label"), F.col("label").alias("_hop"))
        jumped = stepped.join(hop, "label", "left").select(
            "client_id",
            F.least("label", F.coalesce("_hop", "label")).alias("label"),
            "_old",
        )
        jumped = materialize(jumped.withColumn("_moved", F.col("label") < F.col("_old")).drop("_old"), "identity-labels")
        changed = jumped.filter("_moved").count()
        labels = jumped.select("client_id", "label")
        if changed == 0:
            return labels


def customer_identity_clusters(cleaned: DataFrame) -> DataFrame:
    """Client ids linked, directly or transitively, by a shared phone (six digits or
    more) or by the same name and birth date; one row per id in a cluster of two or
    more, labelled by the cluster's smallest id."""
    labels = connected_components(identity_keys(cleaned))
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes.filter(F.col("size") >= 2), "label").select(
        "client_id", F.col("label").alias("cluster_id"), "size"
    )


FEMALE = "Female"
MALE = "Male"

# Votes needed before a first name, or a name ending, decides a prediction on its own.
MIN_NAME_VOTES = 1


def client_first_names(cleaned: DataFrame) -> DataFrame:
    """Per real client (not empty, not the guest card): the first word, lower-cased, of
    its most frequent non-empty name (ties to the smallest), and its recorded sexes."""
    rows = cleaned.filter((F.col("client_id") != "") & (F.col("client_id") != GUEST_CARD))
    names = rows.groupBy("client_id", "name").agg(
        F.count(F.lit(1)).alias("n"),
        F.bool_or(F.col("sex") == FEMALE).alias("_f"),
        F.bool_or(F.col("sex") == MALE).alias("_m"),
        F.bool_and(F.col("sex") == "Unknown").alias("_unknown"),
    )
    top = F.min(F.when(F.col("name") != "", F.struct((-F.col("n")).alias("neg"), F.col("name").alias("name"))))["name"]
    clients = names.groupBy("client_id").agg(
        top.alias("name"), F.bool_or("_f").alias("_f"), F.bool_or("_m").alias("_m"), F.bool_and("_unknown").alias("_unknown")
    )
    first = F.lower(F.split(F.col("name"), " ", -1)[0])
    return clients.select("client_id", first.alias("first_name"), "_f", "_m", "_unknown")


def sex_inference(cleaned: DataFrame) -> DataFrame:
    """Predict Female or Male for clients whose rows all say Unknown.

    Clients with exactly one of Female and Male recorded are the training set. A client
    gets the majority sex of known clients sharing its first name; a first name never
    seen backs off to the majority of its last two letters, then its last letter, then
    the overall majority. All votes are grouped counts joined back by key. The clients are
    written once, as every vote reads them.
    """
    clients = materialize(client_first_names(cleaned), "client-names")
    known = clients.filter(F.col("_f") != F.col("_m")).filter(F.col("first_name").isNotNull() & (F.col("first_name") != ""))
    known = known.select("first_name", F.when(F.col("_f"), 1).otherwise(0).alias("female"))
    targets = clients.filter(F.col("_unknown") & F.col("first_name").isNotNull() & (F.col("first_name") != ""))

    def votes(key: F.Column, name: str) -> DataFrame:
        return known.groupBy(key.alias(name)).agg(
            F.sum("female").alias(f"{name}_f"), F.count(F.lit(1)).alias(f"{name}_n")
        )

    by_name = votes(F.col("first_name"), "k_name")
    by_two = votes(F.substring("first_name", -2, 2), "k_two")
    by_one = votes(F.substring("first_name", -1, 1), "k_one")
    # One aggregate row: the overall vote, used when no name evidence exists.
    overall = known.agg(F.sum("female").alias("all_f"), F.count(F.lit(1)).alias("all_n")).first()
    overall_share = overall["all_f"] / overall["all_n"] if overall["all_n"] else 0.5

    t = (
        targets.select(
            "client_id",
            F.col("first_name").alias("k_name"),
            F.substring("first_name", -2, 2).alias("k_two"),
            F.substring("first_name", -1, 1).alias("k_one"),
        )
        .join(by_name, "k_name", "left")
        .join(by_two, "k_two", "left")
        .join(by_one, "k_one", "left")
    )

    def share(level: str) -> F.Column:
        return F.when(F.col(f"{level}_n") >= MIN_NAME_VOTES, F.col(f"{level}_f") / F.col(f"{level}_n"))

    female_share = F.coalesce(share("k_name"), share("k_two"), share("k_one"), F.lit(overall_share))
    return t.select("client_id", F.when(female_share >= 0.5, F.lit(FEMALE)).otherwise(F.lit(MALE)).alias("predicted_sex"))


# ---------------------------------------------------------------------------------------
# DuckDB statement; ``cleaned`` comes from the cleaned-rows CTEs.

SHARED_IDENTITY_CLIENTS_SQL = f"""WITH {CLEANED_ROWS_CTE},
p AS (
  SELECT DISTINCT lower(trim(name)) AS name_key, birthday, client_id FROM cleaned
  WHERE client_id <> '' AND name <> '' AND birthday IS NOT NULL
)
SELECT name_key, birthday, count(*) AS clients, list_sort(list(client_id)) AS client_ids
FROM p GROUP BY name_key, birthday HAVING count(*) >= 2"""
