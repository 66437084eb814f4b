"""Schemas for all input tables."""

from __future__ import annotations

from collections.abc import Mapping

ORDER_TIME_COLUMNS = (
    "order_purchase_timestamp",
    "order_approved_at",
    "order_delivered_carrier_date",
    "order_delivered_customer_date",
    "order_estimated_delivery_date",
)
REVIEW_TIME_COLUMNS = ("review_creation_date", "review_answer_timestamp")

# Column name to CSV header mappings for the three manually maintained catalog files, in file order.
PRODUCT_HEADERS = {
    "product_code": "ID",
    "active": "Active (0/1)",
    "product_name": "Name *",
    "categories": "Categories (x,y,z...)",
    "price": "Price tax excluded",
    "tax_rules_id": "Tax rules ID",
    "quantity": "Quantity",
    "short_description": "Short description",
    "long_description": "Description",
    "url_rewritten": "URL rewritten",
    "image_urls": "Image URLs (x,y,z...)",
    "meta_title": "Meta title",
    "meta_description": "Meta description",
}
CATEGORY_HEADERS = {
    "category_name": "Name",
    "category_description": "Description",
    "displayed": "Displayed",
}
COMMENT_HEADERS = {
    "product_name": "Product",
    "reviewer": "Reviewer",
    "rating": "Rating",
    "review": "Review",
    "review_status": "Status",
}

# Timestamps are read as strings because exports contain values no timestamp type can represent.
SCHEMAS: dict[str, dict[str, str]] = {
    "shop_customers": {
        "customer_id": "string",
        "customer_unique_id": "string",
        "customer_zip_code_prefix": "bigint",
        "customer_city": "string",
        "customer_state": "string",
    },
    "shop_orders": {
        "order_id": "string",
        "customer_id": "string",
        "order_status": "string",
        **dict.fromkeys(ORDER_TIME_COLUMNS, "string"),
    },
    "order_items": {
        "order_id": "string",
        "order_item_id": "int",
        "product_id": "string",
        "seller_id": "string",
        "price": "double",
        "freight_value": "double",
    },
    "shop_products": {
        "product_id": "string",
        "product_category_name": "string",
        "product_name_length": "double",
        "product_description_length": "double",
        "product_photos_qty": "double",
        "product_weight_g": "double",
        "product_length_cm": "double",
        "product_height_cm": "double",
        "product_width_cm": "double",
    },
    "order_payments": {
        "order_id": "string",
        "payment_sequential": "int",
        "payment_type": "string",
        "payment_installments": "int",
        "payment_value": "double",
    },
    "order_reviews": {
        "order_id": "string",
        "review_score": "int",
        **dict.fromkeys(REVIEW_TIME_COLUMNS, "string"),
    },
    "labelled_reviews": {
        "review_id": "bigint",
        "review": "string",
        "sentiment": "string",
    },
    "catalog_products": {
        "line_no": "bigint",
        **dict.fromkeys(PRODUCT_HEADERS, "string"),
    },
    "catalog_categories": dict.fromkeys(CATEGORY_HEADERS, "string"),
    "catalog_reviews": {
        "comment_id": "bigint",
        **dict.fromkeys(COMMENT_HEADERS, "string"),
    },
    "chat_turns": {
        "conv_id": "bigint",
        "turn": "bigint",
        "channel": "string",
        "logged_at": "timestamp_ntz",
        "typed_text": "string",
        "messages": "array<struct<texts: array<string>>>",
    },
    "speech_segments": {
        "conv_id": "bigint",
        "turn": "bigint",
        "segment_no": "int",
        "alternatives": "array<string>",
    },
}


def quoted(name: str) -> str:
    """Backtick-quote a column name so that dots and spaces are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(column_types: Mapping[str, str]) -> str:
    """Convert a name-to-type mapping to a DDL schema string."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in column_types.items()
    )
