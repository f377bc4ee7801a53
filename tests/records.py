"""Factories for source rows with valid defaults that tests can override. All values are synthetic."""

from orderloom.tables import (
    APPROVED_AT,
    DELIVERED_AT,
    ESTIMATED_DELIVERY_AT,
    SHIPPED_AT,
    PRODUCT_ATTRIBUTES,
    PURCHASED_AT,
)


def customer(customer_id, person="person", city="Alder", state="AA"):
    return {
        "customer_id": customer_id,
        "customer_unique_id": person,
        "customer_zip_code_prefix": 1000,
        "customer_city": city,
        "customer_state": state,
    }


def seller(seller_id, city="Birch", state="BB", extracted_at=None):
    return {
        "seller_id": seller_id,
        "extracted_at": extracted_at,
        "seller_zip_code_prefix": 2000,
        "seller_city": city,
        "seller_state": state,
    }


def product(product_id, category="toys", listing=(30, 300, 2), box=(500, 10, 20, 30)):
    return {
        "product_id": product_id,
        **dict(zip(PRODUCT_ATTRIBUTES, (category, *listing, *box))),
    }


def order(
    order_id,
    customer_id="c",
    status="delivered",
    purchase="2024-01-01 08:00:00",
    approval="2024-01-01 09:00:00",
    handover="2024-01-02 09:00:00",
    delivery="2024-01-05 09:00:00",
    estimate="2024-01-10 00:00:00",
):
    return {
        "order_id": order_id,
        "customer_id": customer_id,
        "order_status": status,
        PURCHASED_AT: purchase,
        APPROVED_AT: approval,
        SHIPPED_AT: handover,
        DELIVERED_AT: delivery,
        ESTIMATED_DELIVERY_AT: estimate,
    }


def item(
    order_id,
    item_id=1,
    product_id="p",
    seller_id="s",
    price=10,
    freight=2,
    due="2024-01-03",
):
    return {
        "order_id": order_id,
        "order_item_id": item_id,
        "product_id": product_id,
        "seller_id": seller_id,
        "shipping_limit_date": due,
        "price": price,
        "freight_value": freight,
    }


def payment(order_id, sequence_no=1, kind="boleto", installments=1, value=12):
    return {
        "order_id": order_id,
        "payment_sequential": sequence_no,
        "payment_type": kind,
        "payment_installments": installments,
        "payment_value": value,
    }


def message(message_id, order_id, exported_at="2024-02-01", **overrides):
    envelope = {
        "message_id": message_id,
        "exported_at": exported_at,
        "landed_at": "2024-03-01",
    }
    return {**envelope, **order(order_id, **overrides)}


def file_lines(file_name, *lines, landed_at="2024-05-01"):
    return [
        {
            "file_name": file_name,
            "line_no": line_no,
            "landed_at": landed_at,
            "line_text": line,
        }
        for line_no, line in enumerate(lines, start=1)
    ]
