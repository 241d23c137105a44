"""Input table schemas for the jobs. The first column of each table defines the input order.

Timestamps are timezone-naive and represent UTC. Warehouse tables list only the columns in use.
"""

from millrace.sources.tables import Table

LOG_LINES = Table(
    "log_lines",
    """line_id bigint, file_name string, line_no int, host string, log_type string,
    collected_at timestamp_ntz, line_text string""",
)
PATTERN_FILES = Table(
    "pattern_files",
    "row_id bigint, folder string, file_name string, line_no int, line_text string",
)
TOPIC_MESSAGES = Table(
    "topic_messages",
    """message_id bigint, topic string, partition_no int, offset_no bigint, msg_key string,
    sent_at timestamp_ntz, payload string""",
)
ORDER_RECORDS = Table(
    "order_records",
    "record_id bigint, file_name string, line_no int, received_at timestamp_ntz, payload string",
)
API_PAGES = Table(
    "api_pages",
    "download_id bigint, endpoint string, fetched_at timestamp_ntz, http_status int, body string",
)
JSON_DOCUMENTS = Table(
    "json_documents",
    "document_id bigint, kind string, received_at timestamp_ntz, body string",
)
EVENT_BATCHES = Table(
    "event_batches",
    "batch_id bigint, producer string, received_at timestamp_ntz, body string",
)

DIRECTORY_ATTRIBUTES = (
    "mail",
    "cn",
    "display_name",
    "given_name",
    "sn",
    "uid",
    "employee_number",
    "company_id",
    "work_id",
    "main_work_id",
    "is_active",
    "employment_status",
    "preferred_language",
    "member_of",
)
DIRECTORY_ENTRIES = Table(
    "directory_entries",
    f"""entry_id bigint, exported_at timestamp_ntz, dn string,
    attrs struct<{", ".join(f"{name}: array<string>" for name in DIRECTORY_ATTRIBUTES)}>""",
)

FEED_ORDERS = Table(
    "feed_orders",
    """row_id bigint, export_id bigint,
    order_no string, amount string, status string, active boolean""",
)
FEED_CUSTOMERS = Table(
    "feed_customers",
    """row_id bigint, export_id bigint,
    customer_name string, country string, status string, active boolean""",
)
FEED_SCORES = Table("feed_scores", "row_id bigint, export_id bigint, payload string")
FEED_REVIEWS = Table("feed_reviews", "row_id bigint, export_id bigint, payload string")

STORED_ORDERS = Table(
    "stored_orders",
    """row_id bigint, order_id bigint, customer_id string, country string,
    created_at timestamp_ntz, active boolean, trial boolean, status string,
    total_spent decimal(12, 2),
    line_items array<struct<sku: string, price: decimal(12, 2), qty: int>>,
    shipping struct<carrier: string, parcels: array<struct<
        parcel_no: string, weight_g: int, contents: array<struct<sku: string, qty: int>>
    >>>""",
)

ORDERS = Table("orders", "o_orderkey bigint, o_orderdate timestamp_ntz")
LINEITEM = Table(
    "lineitem",
    """l_orderkey bigint, l_quantity double, l_extendedprice double, l_discount double,
    l_returnflag string, l_linestatus string, l_shipdate timestamp_ntz""",
)
EVENTS = Table(
    "events", "event_id bigint, ts timestamp_ntz, user_id bigint, value double"
)
PAGES = Table("pages", "page_id bigint, url string")
