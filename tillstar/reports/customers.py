"""Customer reports: revenue ranking, PII masking, fuzzy name matching and identity resolution."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillstar.functions.money import from_hundredths
from tillstar.functions.nulls import all_not_null
from tillstar.functions.text import ascii_lower, extract_digits
from tillstar.operators.cleaning import UNKNOWN_NAME
from tillstar.operators.components import connected_components
from tillstar.operators.salting import with_group_totals
from tillstar.operators.similarity import find_similar_pairs
from tillstar.sources.tables import read_star

_PLACEHOLDER_NAMES = ("", UNKNOWN_NAME)


def top_customers_page(
    spark: SparkSession, data_dir: str, page: int = 2, page_size: int = 20
) -> DataFrame:
    """Return one page of customers with an email, ranked by net revenue, then last name, then customer ID.

    Each task keeps only the rows up to the end of the page, and only the requested page is collected into an array.
    """
    sort_keys = [
        -F.col("cents"),
        ascii_lower(F.col("customer_last_name")),
        F.col("customer_id"),
    ]
    customer = F.struct(*sort_keys, "customer_last_name", "customer_email", "cents")
    offset = (page - 1) * page_size
    return (
        read_star(spark, data_dir)
        .totals_with("customer_last_name", "customer_email")
        .where(F.col("customer_email") != "")
        .orderBy(*sort_keys)
        .offset(offset)
        .limit(page_size)
        .agg(F.sort_array(F.collect_list(customer)).alias("page"))
        .select(F.posexplode("page").alias("place", "member"))
        .select(
            (F.col("place") + offset + 1).cast("bigint").alias("position"),
            "member.customer_id",
            "member.customer_last_name",
            "member.customer_email",
            from_hundredths("member.cents").alias("revenue"),
        )
    )


def customer_contact_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every customer with an abbreviated name and masked contact details, for sharing with stores."""
    first_name = F.col("customer_first_name")
    email = F.col("customer_email")
    initial = F.when(
        ~first_name.isin(*_PLACEHOLDER_NAMES),
        F.concat(F.substring(first_name, 1, 1), F.lit(".")),
    )
    domain = F.when(
        email.rlike(r"\A[^@]++@[^@]++\z"), F.lower(F.substring_index(email, "@", -1))
    )
    phone = extract_digits(F.col("customer_phone"))
    return read_star(spark, data_dir).customers.select(
        "customer_id",
        F.concat_ws(", ", "customer_last_name", initial).alias("display_name"),
        domain.alias("email_domain"),
        F.concat(F.substring(email, 1, 1), F.lit("***@"), domain).alias("masked_email"),
        F.when(F.length(phone) >= 4, F.substring(phone, -4, 4)).alias("phone_last4"),
    )


def similar_customer_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of customers with the same city and signup date whose names have an edit distance of 1 or 2."""
    block_keys = ["customer_city", "customer_since"]
    first_name = F.col("customer_first_name")
    last_name = F.col("customer_last_name")
    customers = (
        read_star(spark, data_dir)
        .customers.where(
            (F.col("customer_city") != "") & all_not_null("customer_since")
        )
        .where(
            ~first_name.isin(*_PLACEHOLDER_NAMES) & ~last_name.isin(*_PLACEHOLDER_NAMES)
        )
        .select(
            *block_keys,
            F.lower(F.concat_ws(" ", first_name, last_name)).alias("name"),
            "customer_id"
        )
    )
    return (
        find_similar_pairs(customers, block_keys, "name")
        .join(customers.toDF(*block_keys, "text_a", "id_a"), [*block_keys, "text_a"])
        .join(customers.toDF(*block_keys, "text_b", "id_b"), [*block_keys, "text_b"])
        .select(F.least("id_a", "id_b"), F.greatest("id_a", "id_b"), "distance")
        .toDF("customer_id_a", "customer_id_b", "distance")
    )


def customer_identity_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each customer to a household: the connected component formed by shared emails or phone numbers.

    Customers who share a contact each get one edge to the lowest customer ID among them, avoiding pairwise edges.
    """
    customers = read_star(spark, data_dir).customers
    email = F.col("customer_email")
    phone = extract_digits(F.col("customer_phone"))
    contacts = (
        customers.select(
            F.col("customer_id").alias("node"),
            F.when(email != "", email).alias("email"),
            F.when(phone.rlike("[1-9]"), phone).alias("phone"),
        )
        .unpivot("node", ["email", "phone"], "kind", "contact")
        .where(all_not_null("contact"))
    )
    edges = with_group_totals(
        contacts, ["kind", "contact"], "node", root=F.min("node")
    ).where("root < node")
    labels = connected_components(edges).toDF("customer_id", "household_id")
    size = F.count("*") + 1
    roots = labels.groupBy("household_id").agg(
        size.alias("household_size"), F.col("household_id").alias("customer_id")
    )
    non_roots = with_group_totals(
        labels, ["household_id"], "customer_id", household_size=size
    )
    return customers.join(roots.unionByName(non_roots), "customer_id", "left").select(
        "customer_id",
        F.coalesce("household_id", "customer_id").alias("household_id"),
        F.coalesce("household_size", F.lit(1)).alias("household_size"),
    )
