"""Builders for source table rows with sensible defaults. All test data is synthetic."""

import json
from datetime import datetime, timedelta

START = datetime(2025, 6, 1)


def day(number, hours=0.0):
    """Return a timestamp on the given day of June 2025."""
    return START + timedelta(days=number - 1, hours=hours)


def version(key, number, deleted=False, **columns):
    timestamps = {"updated_at": day(number), "_fivetran_synced": day(number, 1)}
    return {"id": key, **timestamps, "_fivetran_deleted": deleted, **columns}


def issue(key, deleted=False, **columns):
    return {
        "id": key,
        "identifier": f"I-{key}",
        "created_at": day(10),
        "_fivetran_deleted": deleted,
        **columns,
    }


def attribute(record_id, name, elements, object_id=1):
    return {
        "record_id": record_id,
        "record_object_id": object_id,
        "name": name,
        "value": json.dumps(elements),
    }


def subscription(key, number, status="active", **columns):
    period = {"current_period_start": day(5), "current_period_end": day(30)}
    timestamps = {
        "created": START,
        "_fivetran_start": day(number),
        "_fivetran_synced": day(number),
    }
    return {
        "id": key,
        "customer_id": 1,
        "status": status,
        **period,
        **timestamps,
        **columns,
    }


def build_linked_customer_tables(email="ann@a.example", items=1):
    """Build the tables that link subscription 1 (5 points per item) to project 7, excluding issues and versions."""
    return {
        "lookups": [
            {"id": 1, "kind": "crm_object", "singular_noun": "Company"},
            {"id": 2, "kind": "price", "product_id": 3},
            {"id": 3, "kind": "product", "metadata": '{"monthly_points":"5"}'},
            {
                "id": 4,
                "kind": "workflow_state",
                "state_name": "Done",
                "state_type": "completed",
            },
            {
                "id": 5,
                "kind": "workflow_state",
                "state_name": "Doing",
                "state_type": "started",
            },
        ],
        "billing_objects": [
            {"id": 1, "kind": "customer", "email": email},
            *[
                {
                    "id": 10 + i,
                    "kind": "subscription_item",
                    "subscription_id": 1,
                    "plan_id": 2,
                }
                for i in range(items)
            ],
        ],
        "record_values": [
            attribute(
                1,
                "email_addresses",
                [{"email_address": "ann@a.example", "email_domain": "a.example"}],
                9,
            ),
            attribute(2, "domains", [{"domain": "a.example"}]),
        ],
        "id_sheets": [
            {
                "row_id": 1,
                "sheet": "company_ids",
                "attio_company_id": 2,
                "linear_customer_id": 6,
            },
            {
                "row_id": 2,
                "sheet": "project_ids",
                "linear_customer_id": 6,
                "linear_project_id": 7,
            },
        ],
    }


def make_text_property(property_type, *texts):
    return {
        "type": property_type,
        property_type: [{"plain_text": text} for text in texts],
    }


def book(page_id, name=None, title=None, image=None, cover=None):
    properties = {
        "Name": make_text_property("title", *([] if name is None else [name])),
        "bookTitle": make_text_property(
            "rich_text", *([] if title is None else [title])
        ),
        "remoteImageUrl": {"type": "url", "url": image},
    }
    external_cover = {"type": "external", "external": {"url": cover}}
    return {
        "id": page_id,
        "cover": external_cover if cover else None,
        "properties": properties,
    }


def make_response(number, request, body, status=200, **columns):
    body_text = body if body is None or isinstance(body, str) else json.dumps(body)
    metadata = {"response_id": number, "received_at": START + timedelta(minutes=number)}
    return {
        **metadata,
        "request": request,
        "page_set": "books",
        "http_status": status,
        "body": body_text,
        **columns,
    }


def make_query_response(number, *pages, **columns):
    return make_response(number, "query", {"results": pages}, **columns)


def reply(number, request, page, status=200):
    return make_response(number, request, page, status, page_id=page["id"])
