"""Marketplace listings built from the inventory: titles, pictures, price state and feeds.

Everything here is a projection over the inventory plus, for price state, one
keyed aggregation of the decision feed joined back by stripped id.  The
decision feed is folded per key before the join, so the inventory side is
shuffled once and a hot item's decisions are partially aggregated map-side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cardwright.functions.text import casefold, clean, empty_to_null, strip_or_null, ustrip
from cardwright.operators.ordering import with_position
from cardwright.sources import sinks

# Listing defaults.
TITLE_MAX_LENGTH = 80
CATEGORY_ID = "261328"
DEFAULT_CONDITION = "Very Good"
SHIPPING_MODE = "flat"
SHIPPING_AMOUNT = "9.75"
RETURNS_ACCEPTED = False
PICTURE_SEPARATOR = "|"
DEFAULT_IMAGE_BASE = "https://images.example.com/cards/"

FEED_COLUMNS = ["sku", "category", "title", "description", "price", "condition", "shipping_type",
                "shipping_service_cost", "returns_accepted", "picture_url"]
FEED_HEADERS = ["SKU", "Category", "Title", "Description", "Price", "Condition", "ShippingType",
                "ShippingServiceCost", "ReturnsAccepted", "PictureURL"]

# Marketplace ungraded condition ids, and the labels mapped onto them.
UNGRADED_CONDITION_ID = 4000
CONDITION_DESCRIPTOR_TYPE_ID = 40001
CONDITION_VALUE_IDS = {"Near Mint or Better": 400011, "Excellent": 400012, "Very Good": 400013, "Poor": 400014}
CONDITION_FALLBACKS = {"Mint": "Near Mint or Better", "Near Mint": "Near Mint or Better", "Good": "Poor",
                       "Fair": "Poor"}

DECISIVE_STATUSES = ("approved", "rejected", "withdrawn")


# ---------------------------------------------------------------------------
# Titles and pictures
# ---------------------------------------------------------------------------


def listing_title(year: Column, set_name: Column, manufacturer: Column, number: Column,
                  name: Column, team: Column) -> Column:
    """Title from year, set (else manufacturer), #number, name and team, cut to 80 characters."""
    c_year, c_set = clean(year.cast("string")), clean(set_name)
    show_year = F.when(c_set.isNotNull() & casefold(c_set).contains(casefold(c_year)), None).otherwise(c_year)
    c_number = clean(number)
    hashed = F.when(c_number.startswith("#"), c_number).otherwise(F.concat(F.lit("#"), c_number))
    full = empty_to_null(F.concat_ws(" ", show_year, F.coalesce(c_set, clean(manufacturer)), hashed,
                                     clean(name), clean(team)))
    head = F.substring(full, 1, TITLE_MAX_LENGTH)
    cut = F.when(head.contains(" "), F.regexp_replace(head, " [^ ]*$", "")).otherwise(head)
    return F.when(F.length(full) <= TITLE_MAX_LENGTH, full).otherwise(empty_to_null(ustrip(cut)))


def inventory_title() -> Column:
    first = F.get(F.col("subjects"), 0)
    return listing_title(F.col("card.year"), F.col("card.set"), F.col("card.manufacturer"),
                         F.col("card.card_number"), first["name"], first["team"])


def build_listing_titles(inventory: DataFrame) -> DataFrame:
    return inventory.select("item_id", inventory_title().alias("title"))


def webp_name(filename: Column) -> Column:
    """Last path segment with its last extension replaced by (or extended with) '.webp'."""
    segment = F.regexp_extract(filename, r"([^/]*)$", 1)
    return F.when(segment.rlike(r"^.+\.[^.]*$"), F.regexp_replace(segment, r"\.[^.]*$", ".webp")).otherwise(
        F.concat(segment, F.lit(".webp"))
    )


def picture_urls(base: str) -> Column:
    """Public WebP URLs of the front then back image, skipping missing ones."""
    prefix = base.rstrip("/") + "/"
    names = F.array(F.col("images.front.filename"), F.col("images.back.filename"))
    present = F.filter(names, lambda n: n.isNotNull() & (n != ""))
    return F.transform(present, lambda n: F.concat(F.lit(prefix), webp_name(n)))


def build_picture_urls(inventory: DataFrame, base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    return inventory.select("item_id", picture_urls(base).alias("picture_urls"))


def check_listing_item_ids(inventory: DataFrame) -> DataFrame:
    """Gate before listings: ids missing after stripping, and stripped ids held twice."""
    stripped = inventory.select(empty_to_null(ustrip(F.col("item_id").cast("string"))).alias("sid"))
    missing = stripped.where(F.col("sid").isNull()).select(
        F.lit("missing").alias("kind"), F.lit(None).cast("string").alias("item_id"), F.lit(1).cast("bigint").alias("records")
    )
    dup = (
        stripped.where(F.col("sid").isNotNull()).groupBy("sid").agg(F.count(F.lit(1)).alias("records"))
        .where(F.col("records") >= 2)
        .select(F.lit("duplicate").alias("kind"), F.col("sid").alias("item_id"), "records")
    )
    return missing.unionByName(dup)


def build_draft_listings(inventory: DataFrame, base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """One draft listing per item: unapproved, unpriced, with title and pictures."""
    return inventory.select(
        "item_id",
        inventory_title().alias("title"),
        picture_urls(base).alias("picture_urls"),
        F.lit("draft").alias("status"),
        F.lit(CATEGORY_ID).alias("category_id"),
        F.lit(DEFAULT_CONDITION).alias("condition"),
        F.struct(*[c for c in inventory.columns]).alias("inventory"),
    )


# ---------------------------------------------------------------------------
# Price and condition decisions
# ---------------------------------------------------------------------------

STATE_COLUMNS = ["recommended_price", "condition_recommended", "approved", "approved_price",
                 "condition_approved", "approved_by", "approved_at", "decisions"]


def strip_key(item_id: Column) -> Column:
    """Join key between decisions and items: the id stripped of Unicode white space."""
    return ustrip(item_id)


def decision_state_agg(decisions: DataFrame) -> DataFrame:
    """Per stripped item id: the fold of its (unique) decisions in (decided_at, approval_id) order.

    Only maxima and a count are kept, so the same aggregation runs in batch
    and as streaming state.
    """
    keyed = decisions.withColumn("key", strip_key(F.col("item_id")))
    order = [F.col("decided_at"), F.col("approval_id")]

    def last_where(cond: Column, *values: str) -> Column:
        return F.max(F.when(cond, F.struct(*order, *[F.col(v) for v in values])))

    decisive = F.col("status").isin(*DECISIVE_STATUSES)
    return keyed.groupBy("key").agg(
        last_where(F.col("recommended_price").isNotNull(), "recommended_price").alias("rp"),
        last_where(F.col("condition_recommended").isNotNull(), "condition_recommended").alias("cr"),
        last_where(decisive, "status", "approved_price", "condition_approved", "approved_by").alias("ap"),
        F.count(F.lit(1)).alias("decisions"),
    )


def decision_state(approvals: DataFrame) -> DataFrame:
    """Batch fold of the decision feed; rows repeating an approval id count once."""
    return decision_state_agg(approvals.dropDuplicates(["approval_id"]))


def state_columns() -> list[Column]:
    approved = F.coalesce(F.col("ap.status") == "approved", F.lit(False))
    return [
        F.col("rp.recommended_price").alias("recommended_price"),
        F.coalesce(F.col("cr.condition_recommended"), F.lit(DEFAULT_CONDITION)).alias("condition_recommended"),
        approved.alias("approved"),
        F.when(approved, F.col("ap.approved_price")).alias("approved_price"),
        F.when(approved, F.col("ap.condition_approved")).alias("condition_approved"),
        F.when(approved, F.col("ap.approved_by")).alias("approved_by"),
        F.when(approved, F.col("ap.decided_at")).alias("approved_at"),
        F.coalesce(F.col("decisions"), F.lit(0)).cast("bigint").alias("decisions"),
    ]


def apply_price_approvals(inventory: DataFrame, approvals: DataFrame) -> DataFrame:
    """Listing price and approval state per inventory item."""
    keyed = inventory.select("item_id", strip_key(F.col("item_id")).alias("key"))
    joined = keyed.join(decision_state(approvals), "key", "left")
    return joined.select("item_id", *state_columns())


def unmatched_decisions(inventory: DataFrame, approvals: DataFrame) -> DataFrame:
    """Decisions whose stripped id matches no inventory item."""
    keys = inventory.select(ustrip(F.col("item_id")).alias("key")).distinct()
    return approvals.withColumn("key", ustrip(F.col("item_id"))).join(keys, "key", "left_anti").drop("key")


def priced_listings(inventory: DataFrame, approvals: DataFrame, base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """Draft listings with the decision state laid over them."""
    drafts = build_draft_listings(inventory, base).drop("inventory")
    joined = drafts.withColumn("key", strip_key(F.col("item_id"))).join(decision_state(approvals), "key", "left")
    return joined.select(*drafts.columns, *state_columns())


DECISION_FIELDS = ("approval_id bigint, item_id string, status string, recommended_price decimal(10,2), approved_price decimal(10,2), "
                   "condition_recommended string, condition_approved string, approved_by string, decided_at timestamp")


def listing_records(inventory: DataFrame, approvals: DataFrame | None = None, base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """Complete listings by item: ``listing``, and ``inventory``, the record that it was built from.

    Without decisions every listing is an unapproved draft without a price.
    """
    if approvals is None:
        approvals = inventory.sparkSession.createDataFrame([], DECISION_FIELDS)
    drafts = build_draft_listings(inventory, base)
    joined = drafts.withColumn("key", strip_key(F.col("item_id"))).join(decision_state(approvals), "key", "left").select(*drafts.columns, *state_columns())
    part = lambda **fields: F.struct(*[value.alias(name) for name, value in fields.items()])
    return joined.select("item_id", part(
        status=F.col("status"), category_id=F.col("category_id"), title=F.col("title"), picture_urls=F.col("picture_urls"),
        condition=part(recommended=F.col("condition_recommended"), approved=F.col("condition_approved")),
        pricing=part(recommended_price=F.col("recommended_price"), approved_price=F.col("approved_price")),
        shipping=part(mode=F.lit(SHIPPING_MODE), amount=F.lit(SHIPPING_AMOUNT).cast("decimal(10,2)")), returns=part(accepted=F.lit(RETURNS_ACCEPTED)),
        approval=part(approved=F.col("approved"), approved_by=F.col("approved_by"), approved_at=F.col("approved_at")),
    ).alias("listing"), "inventory")


# ---------------------------------------------------------------------------
# Feeds
# ---------------------------------------------------------------------------


def _money(c: Column) -> Column:
    """Amount with exactly two decimals, e.g. '12.50'."""
    return c.cast("decimal(20,2)").cast("string")


def _nonzero(c: Column) -> Column:
    return F.when(c.isNotNull() & (c != 0), c)


def listing_condition() -> Column:
    return F.coalesce(empty_to_null(F.col("condition_approved")), F.col("condition_recommended"))


def upload_feed_rows(listings: DataFrame) -> DataFrame:
    price = F.coalesce(_nonzero(F.col("approved_price")), _nonzero(F.col("recommended_price")))
    return listings.select(
        F.col("item_id").alias("sku"),
        F.lit(CATEGORY_ID).alias("category"),
        F.col("title"),
        F.lit("").alias("description"),
        F.coalesce(_money(price), F.lit("")).alias("price"),
        listing_condition().alias("condition"),
        F.lit(SHIPPING_MODE).alias("shipping_type"),
        F.lit(SHIPPING_AMOUNT).alias("shipping_service_cost"),
        F.lit("ReturnsAccepted" if RETURNS_ACCEPTED else "ReturnsNotAccepted").alias("returns_accepted"),
        F.array_join(F.col("picture_urls"), PICTURE_SEPARATOR).alias("picture_url"),
    )


def export_upload_feed(inventory: DataFrame, approvals: DataFrame, base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """Ten-column upload feed, one row per listing, ordered by sku."""
    return upload_feed_rows(priced_listings(inventory, approvals, base)).orderBy("sku")


def eligibility_reasons() -> Column:
    reasons = F.array(
        F.when(~F.col("approved"), F.lit("not_approved")),
        F.when(F.col("approved_price").isNull() | (F.col("approved_price") == 0), F.lit("no_price")),
        F.when(F.size("picture_urls") == 0, F.lit("no_images")),
    )
    return F.filter(reasons, lambda r: r.isNotNull())


def check_export_eligibility(inventory: DataFrame, approvals: DataFrame, base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    listings = priced_listings(inventory, approvals, base)
    return listings.select("item_id", (F.size(eligibility_reasons()) == 0).alias("eligible"),
                           eligibility_reasons().alias("reasons"))


def export_approved_feed(inventory: DataFrame, approvals: DataFrame, base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """The upload feed restricted to approved, priced and pictured listings."""
    listings = priced_listings(inventory, approvals, base)
    eligible = listings.where(F.size(eligibility_reasons()) == 0)
    return upload_feed_rows(eligible).orderBy("sku")


def excluded_listings(inventory: DataFrame, approvals: DataFrame, base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """Listings left out of the approved feed, with their reasons."""
    return check_export_eligibility(inventory, approvals, base).where(~F.col("eligible"))


def plan_feed_changes(inventory: DataFrame, approvals: DataFrame, since: str, base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """What to add, revise or end on the marketplace since the approved feed was last sent.

    The feed of the decisions received before the instant ``since`` is compared
    with the feed of all decisions, by sku.  ``End`` rows show what was sent.
    """
    sent = approvals.where(F.col("received_at") < F.lit(since).cast("timestamp"))
    old = export_approved_feed(inventory, sent, base).select("sku", F.struct(*FEED_COLUMNS).alias("old"))
    new = export_approved_feed(inventory, approvals, base).select("sku", F.struct(*FEED_COLUMNS).alias("new"))
    action = F.when(F.col("old").isNull(), F.lit("Add")).when(F.col("new").isNull(), F.lit("End")).otherwise(F.lit("Revise"))
    return (
        old.join(new, "sku", "full_outer").where(~F.col("old").eqNullSafe(F.col("new")))
        .select(action.alias("action"), F.coalesce("new", "old").alias("row")).select("action", "row.*")
    )


def write_feed_changes(changes: DataFrame, root: str) -> str:
    """The changes as a CSV feed; readers see it only once it is complete."""
    return sinks.write_csv_feed(changes, root, changes.columns, "sku")


# Marketplace condition of graded cards, and the descriptor types that describe the grading.
GRADED_CONDITION_ID = 2750
GRADING_DESCRIPTORS = {"grader": 27501, "grade": 27502, "certification_number": 27503}


def _stripped_reports(reports: DataFrame) -> DataFrame:
    return reports.select("report_id", "graded_at", *[strip_or_null(F.col(c)).alias(c) for c in ("item_id", *GRADING_DESCRIPTORS)])


def map_graded_conditions(inventory: DataFrame, reports: DataFrame) -> DataFrame:
    """Grader, grade and certification number of each professionally graded item, as marketplace descriptors.

    The latest report that names a grader and a grade counts; nothing is taken
    from older ones.
    """
    latest = (
        _stripped_reports(reports).where("grader is not null and grade is not null").groupBy(F.col("item_id").alias("key"))
        .agg(F.max(F.struct("graded_at", "report_id", *GRADING_DESCRIPTORS)).alias("r"))
    )
    descriptors = F.array(*[F.struct(F.lit(i).alias("descriptor_type_id"), F.col(f"r.{c}").alias("value"))
                            for c, i in GRADING_DESCRIPTORS.items()])
    return (
        inventory.select("item_id", strip_key(F.col("item_id")).alias("key")).join(latest, "key")
        .select("item_id", F.lit(GRADED_CONDITION_ID).alias("condition_id"), F.inline(descriptors)).where("value is not null")
    )


def unused_grade_reports(inventory: DataFrame, reports: DataFrame) -> DataFrame:
    """Grade reports that cannot be used, with the reason: no grader or grade, or no such item."""
    keys = inventory.select(strip_key(F.col("item_id")).alias("item_id"), F.lit(True).alias("known")).distinct()
    reason = F.when(F.col("grader").isNull() | F.col("grade").isNull(), F.lit("incomplete")).when(
        F.col("known").isNull(), F.lit("unknown_item"))
    return _stripped_reports(reports).distinct().join(keys, "item_id", "left").withColumn("reason", reason).where(
        "reason is not null").drop("known")


def map_marketplace_conditions(inventory: DataFrame, approvals: DataFrame) -> DataFrame:
    listings = apply_price_approvals(inventory, approvals)
    condition = listing_condition()
    fallback = F.create_map(*[F.lit(x) for kv in CONDITION_FALLBACKS.items() for x in kv])
    ids = F.create_map(*[F.lit(x) for kv in CONDITION_VALUE_IDS.items() for x in kv])
    label = F.when(condition.isin(*CONDITION_VALUE_IDS), condition).otherwise(F.try_element_at(fallback, condition))
    return listings.select(
        "item_id",
        condition.alias("condition"),
        label.alias("label"),
        F.when(label.isNotNull(), F.lit(UNGRADED_CONDITION_ID)).alias("condition_id"),
        F.when(label.isNotNull(), F.lit(CONDITION_DESCRIPTOR_TYPE_ID)).alias("descriptor_type_id"),
        F.try_element_at(ids, label).cast("int").alias("descriptor_value_id"),
    )


# Item specifics: marketplace field and the inventory value it is read from.
def _aspects() -> list[tuple[str, Column]]:
    first = F.get(F.col("subjects"), 0)
    return [
        ("C:Sport", F.col("entity.sport")),
        ("C:Player/Athlete", first["name"]),
        ("C:Team", first["team"]),
        ("C:Manufacturer", F.col("card.manufacturer")),
        ("C:Set", F.col("card.set")),
        ("C:Season", F.col("card.year").cast("string")),
        ("C:Year Manufactured", F.col("card.year").cast("string")),
        ("C:Card Number", F.col("card.card_number")),
        ("C:Language", F.col("card.language")),
        ("C:Autographed", F.when(F.col("attributes.autograph"), F.lit("Yes")).otherwise(F.lit("No"))),
        ("C:Type", F.col("entity.entity_type")),
    ]


def _has_sport() -> Column:
    return F.col("entity.sport").isNotNull() & (ustrip(F.col("entity.sport")) != "")


def map_item_aspects(inventory: DataFrame) -> DataFrame:
    """Item specifics per item and aspect; items without a sport give no rows."""
    pairs = F.array(*[F.struct(F.lit(name).alias("aspect"), value.alias("value")) for name, value in _aspects()])
    rows = inventory.where(_has_sport()).select("item_id", F.explode(pairs).alias("a"))
    return rows.select("item_id", "a.aspect", "a.value").where(
        F.col("value").isNotNull() & (ustrip(F.col("value")) != "")
    )


def items_without_sport(inventory: DataFrame) -> DataFrame:
    return inventory.where(~_has_sport()).select("item_id")


# ---------------------------------------------------------------------------
# Descriptions and the template feed
# ---------------------------------------------------------------------------


def _text(c: Column) -> Column:
    """Printable text: null and '' print as ''."""
    return F.coalesce(c.cast("string"), F.lit(""))


def card_number_text() -> Column:
    """Card number, empty when null, '' or the integer 0."""
    zero = F.col("card.card_number_is_integer") & (F.col("card.card_number") == "0")
    return F.when(F.coalesce(zero, F.lit(False)), F.lit("")).otherwise(_text(F.col("card.card_number")))


def year_text() -> Column:
    return F.when(F.col("card.year") == 0, F.lit("")).otherwise(_text(F.col("card.year")))


def description() -> Column:
    year, set_name = year_text(), _text(F.col("card.set"))
    heading = (
        F.when((year != "") & (set_name != ""),
               F.when(casefold(set_name).contains(casefold(year)), set_name).otherwise(F.concat(year, F.lit(" "), set_name)))
        .when(year != "", year)
        .otherwise(set_name)
    )
    first = F.get(F.col("subjects"), 0)
    observations = F.coalesce(F.col("condition.observations"), F.array())
    typed = F.filter(observations, lambda o: o["type"].isNotNull() & (o["type"] != ""))
    items = F.when(F.size(typed) > 0, F.array_join(F.transform(typed, lambda o: F.concat(F.lit("<li>"), o["type"], F.lit("</li>"))), "")) \
        .otherwise(F.lit("<li>Please review photos for condition.</li>"))
    return F.concat(
        F.lit("<p><strong>"), heading, F.lit("</strong></p><ul><li>Player: "), _text(first["name"]),
        F.lit("</li><li>Team: "), _text(first["team"]), F.lit("</li><li>Card Number: "), card_number_text(),
        F.lit("</li></ul><p><strong>Condition Notes</strong></p><ul>"), items,
        F.lit("</ul><p>Please review all photos carefully before purchase.</p>"),
    )


def build_item_descriptions(inventory: DataFrame) -> DataFrame:
    return inventory.select("item_id", description().alias("description"))


def select_requested_items(inventory: DataFrame, requests: DataFrame, request: str) -> DataFrame:
    """Inventory items named by one request list, with their rank by id."""
    wanted = requests.where(F.col("request_name") == request).select("item_id").distinct()
    picked = inventory.select("item_id").join(wanted, "item_id", "left_semi")
    return with_position(picked, "item_id").select("item_id", F.col("position").cast("int").alias("position"))


def missing_requested_items(inventory: DataFrame, requests: DataFrame) -> DataFrame:
    ids = inventory.select("item_id")
    return requests.select("request_name", "item_id").distinct().join(ids, "item_id", "left_anti") \
        .select("request_name", "item_id")


# Template feed: fixed values, in column order.
TEMPLATE_FIXED = {
    "action": "Add", "category": CATEGORY_ID, "condition_id": "4000", "card_condition": "400012",
    "format": "FixedPrice", "duration": "GTC", "start_price": "14.00", "quantity": "1",
    "location": "Kansas City, MO", "shipping_type": "Flat", "shipping_service": "USPSPriority",
    "shipping_cost": "0.00", "dispatch_time_max": "1", "returns_option": "ReturnsNotAccepted",
}
TEMPLATE_COLUMNS = ["action", "custom_label", "category", "title", "condition_id", "card_condition", "sport",
                    "player", "manufacturer", "season", "set_name", "team", "autographed", "card_number", "type",
                    "year_manufactured", "language", "pic_url", "description", "format", "duration",
                    "start_price", "quantity", "location", "shipping_type", "shipping_service", "shipping_cost",
                    "dispatch_time_max", "returns_option"]
# Template headers of the marketplace's bulk listing template, in column order.
TEMPLATE_HEADERS = [
    "*Action(SiteID=US|Country=US|Currency=USD|Version=1193|CC=UTF-8)",
    "CustomLabel",
    "*Category",
    "*Title",
    "*ConditionID",
    "CD:Card Condition - (ID: 40001)",
    "*C:Sport",
    "C:Player/Athlete",
    "C:Manufacturer",
    "C:Season",
    "C:Set",
    "C:Team",
    "C:Autographed",
    "C:Card Number",
    "C:Type",
    "C:Year Manufactured",
    "C:Language",
    "PicURL",
    "*Description",
    "*Format",
    "*Duration",
    "*StartPrice",
    "*Quantity",
    "*Location",
    "ShippingType",
    "ShippingService-1:Option",
    "ShippingService-1:Cost",
    "*DispatchTimeMax",
    "*ReturnsAcceptedOption",
]


def template_feed_rows(inventory: DataFrame, requests: DataFrame, request: str,
                       base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    """The 29 text columns for the requested items, ordered by id."""
    picked = inventory.join(requests.where(F.col("request_name") == request).select("item_id").distinct(),
                            "item_id", "left_semi")
    first = F.get(F.col("subjects"), 0)
    values = {
        "custom_label": F.col("item_id"),
        "title": _text(inventory_title()),
        "sport": _text(F.col("entity.sport")),
        "player": _text(first["name"]),
        "manufacturer": _text(F.col("card.manufacturer")),
        "season": year_text(),
        "set_name": _text(F.col("card.set")),
        "team": _text(first["team"]),
        "autographed": F.when(F.col("attributes.autograph"), F.lit("Yes")).otherwise(F.lit("No")),
        "card_number": card_number_text(),
        "type": _text(F.col("entity.entity_type")),
        "year_manufactured": year_text(),
        "language": _text(F.col("card.language")),
        "pic_url": F.array_join(picture_urls(base), PICTURE_SEPARATOR),
        "description": description(),
    }
    cols = [(F.lit(TEMPLATE_FIXED[c]) if c in TEMPLATE_FIXED else values[c]).alias(c) for c in TEMPLATE_COLUMNS]
    return picked.select(*cols).orderBy("custom_label")


def export_template_feed(inventory: DataFrame, requests: DataFrame, request: str,
                         base: str = DEFAULT_IMAGE_BASE) -> DataFrame:
    return template_feed_rows(inventory, requests, request, base)


def template_feed_gate(inventory: DataFrame, requests: DataFrame, request: str,
                       base: str = DEFAULT_IMAGE_BASE) -> None:
    """Raise when the request names unknown ids or a selected item has no picture."""
    missing = missing_requested_items(inventory, requests.where(F.col("request_name") == request))
    if not missing.isEmpty():
        raise ValueError(f"request {request!r} names items missing from the inventory")
    rows = template_feed_rows(inventory, requests, request, base)
    if not rows.where(F.col("pic_url") == "").isEmpty():
        raise ValueError(f"request {request!r} selects an item without a picture URL")


# Unicode white space as a DuckDB (RE2) class: the characters a Unicode strip removes.
_SQL_WS = r"[\t\n\x{0b}\x{0c}\r \x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

# Reference SQL (DuckDB, tables registered as views) for request lists, id
# checks, price state, pictures and item specifics.
MISSING_REQUESTED_ITEMS_SQL = """
SELECT DISTINCT request_name, item_id FROM requested_items
WHERE item_id NOT IN (SELECT item_id FROM card_inventory WHERE item_id IS NOT NULL)
"""

SELECT_REQUESTED_ITEMS_SQL = """
SELECT item_id, (rank() OVER (ORDER BY item_id))::INTEGER AS position FROM card_inventory
WHERE item_id IN (SELECT item_id FROM requested_items WHERE request_name = 'golden-smoke')
"""

CHECK_LISTING_ITEM_IDS_SQL = f"""
WITH s AS (SELECT nullif(regexp_replace(item_id, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g'), '') AS sid FROM card_inventory)
SELECT 'missing' AS kind, NULL::VARCHAR AS item_id, 1::BIGINT AS records FROM s WHERE sid IS NULL
UNION ALL
SELECT 'duplicate', sid, count(*)::BIGINT FROM s WHERE sid IS NOT NULL GROUP BY sid HAVING count(*) >= 2
"""

APPLY_PRICE_APPROVALS_SQL = f"""
WITH d AS (
  SELECT *, regexp_replace(item_id, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') AS key
  FROM (SELECT *, row_number() OVER (PARTITION BY approval_id) AS k FROM price_approvals) WHERE k = 1),
f AS (
  SELECT key,
    arg_max(recommended_price, (decided_at, approval_id)) FILTER (WHERE recommended_price IS NOT NULL) AS rp,
    arg_max(condition_recommended, (decided_at, approval_id)) FILTER (WHERE condition_recommended IS NOT NULL) AS cr,
    arg_max({{'s': status, 'p': approved_price, 'c': condition_approved, 'b': approved_by, 't': decided_at}},
            (decided_at, approval_id)) FILTER (WHERE status IN ('approved', 'rejected', 'withdrawn')) AS ap,
    count(*) AS n
  FROM d GROUP BY key)
SELECT i.item_id, f.rp AS recommended_price, coalesce(f.cr, 'Very Good') AS condition_recommended,
       coalesce(f.ap.s = 'approved', false) AS approved,
       CASE WHEN f.ap.s = 'approved' THEN f.ap.p END AS approved_price,
       CASE WHEN f.ap.s = 'approved' THEN f.ap.c END AS condition_approved,
       CASE WHEN f.ap.s = 'approved' THEN f.ap.b END AS approved_by,
       CASE WHEN f.ap.s = 'approved' THEN f.ap.t END AS approved_at,
       coalesce(f.n, 0)::BIGINT AS decisions
FROM card_inventory i
LEFT JOIN f ON f.key = regexp_replace(i.item_id, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g')
"""

BUILD_PICTURE_URLS_SQL = f"""
SELECT item_id, list_transform(
    list_filter([images.front.filename, images.back.filename], lambda n: n IS NOT NULL AND n <> ''),
    lambda n: '{DEFAULT_IMAGE_BASE.rstrip("/")}/' || CASE
        WHEN regexp_matches(regexp_extract(n, '([^/]*)$', 1), '^.+\\.[^.]*$')
        THEN regexp_replace(regexp_extract(n, '([^/]*)$', 1), '\\.[^.]*$', '.webp')
        ELSE regexp_extract(n, '([^/]*)$', 1) || '.webp' END) AS picture_urls
FROM card_inventory
"""

MAP_ITEM_ASPECTS_SQL = f"""
WITH a AS (
  SELECT item_id, unnest([
    {{'aspect': 'C:Sport', 'value': entity.sport}},
    {{'aspect': 'C:Player/Athlete', 'value': subjects[1].name}},
    {{'aspect': 'C:Team', 'value': subjects[1].team}},
    {{'aspect': 'C:Manufacturer', 'value': card.manufacturer}},
    {{'aspect': 'C:Set', 'value': card."set"}},
    {{'aspect': 'C:Season', 'value': CAST(card.year AS VARCHAR)}},
    {{'aspect': 'C:Year Manufactured', 'value': CAST(card.year AS VARCHAR)}},
    {{'aspect': 'C:Card Number', 'value': card.card_number}},
    {{'aspect': 'C:Language', 'value': card.language}},
    {{'aspect': 'C:Autographed', 'value': CASE WHEN attributes.autograph THEN 'Yes' ELSE 'No' END}},
    {{'aspect': 'C:Type', 'value': entity.entity_type}}]) AS x
  FROM card_inventory
  WHERE entity.sport IS NOT NULL AND regexp_replace(entity.sport, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') <> '')
SELECT item_id, x.aspect AS aspect, x.value AS value FROM a
WHERE x.value IS NOT NULL AND regexp_replace(x.value, '^{_SQL_WS}+|{_SQL_WS}+$', '', 'g') <> ''
"""


def write_upload_feed(feed: DataFrame, root: str) -> str:
    """Upload feed as CSV (marketplace headers, BOM, CRLF), replacing the previous one only when complete."""
    from cardwright.sources.sinks import write_csv_feed

    return write_csv_feed(feed.select(*FEED_COLUMNS), root, FEED_HEADERS, "sku")


def write_template_feed(inventory: DataFrame, requests: DataFrame, request: str, root: str,
                        base: str = DEFAULT_IMAGE_BASE) -> str:
    """Gate, then write the template feed of one request list with the template's headers."""
    from cardwright.sources.sinks import write_csv_feed

    template_feed_gate(inventory, requests, request, base)
    rows = template_feed_rows(inventory, requests, request, base)
    return write_csv_feed(rows, root, TEMPLATE_HEADERS, "custom_label")
