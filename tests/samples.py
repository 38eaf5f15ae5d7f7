"""Row factories for test tables. All names, addresses and figures are synthetic."""

import gzip
import json
from datetime import date, timedelta

import numpy as np
import pandas as pd

from tests.support import parse_utc

START_TIME = parse_utc("2021-02-01")


def make_listing(row_id: int, **overrides) -> dict:
    """Build a valid listing for a sold single-family home."""
    features = {
        "year_built": 1990.0,
        "baths_full": 2.0,
        "baths_half": 1.0,
        "lot_size": 8000.0,
        "building_size": 1600.0,
    }
    location = {
        "lon": -90.0,
        "lat": 40.0,
        "state_code": "AA",
        "city": "Elm",
        "address_line": "1 Oak St",
    }
    sale = {
        "prop_type": "single_family",
        "beds": 3.0,
        "price": 200_000.0,
        "sold_on": date(2020, 5, 1),
    }
    return {
        "row_id": row_id,
        "property_id": row_id,
        **features,
        **location,
        **sale,
        "last_update": START_TIME,
        **overrides,
    }


def make_offer(
    offer_id: int, state: str | None = "AA", city: str | None = "Elm", **overrides
) -> dict:
    """Build an offer for a single-family home that is for sale."""
    address = {
        "line": "1 Oak St",
        "city": city,
        "state_code": state,
        "lon": -90.0,
        "lat": 40.0,
    }
    features = {
        "prop_type": "single_family",
        "beds": 3.0,
        "building_size": {"size": 1500.0, "units": "sqft"},
    }
    metadata = {
        "offer_id": offer_id,
        "property_id": offer_id,
        "collected_at": START_TIME,
    }
    return {**metadata, "address": address, **features, **overrides}


def make_sold_body(total: int | None, *listings) -> str:
    """Build a valid JSON response body for one page of the sold feed."""
    counts = {"returned_rows": max(len(listings), 1), "meta": {"matching_rows": total}}
    return json.dumps({**counts, "properties": listings})


def make_for_sale_body(total: int | None, *listings, status: int = 200) -> str:
    """Build a JSON response body for one page of the for-sale feed."""
    return json.dumps({"status": status, "data": {"total": total, "results": listings}})


def make_response(
    response_id: int, body: str | None, city: str = "ELM", offset: int = 0, **overrides
) -> dict:
    """Build a logged API response, from the sold feed unless ``api`` is overridden."""
    page_key = {"api": "sold", "state_code": "AA", "city": city, "page_offset": offset}
    fetched_at = START_TIME + timedelta(hours=response_id)
    return {
        "response_id": response_id,
        **page_key,
        "fetched_at": fetched_at,
        "body": body,
        **overrides,
    }


def make_worklist_line(
    line_no: int,
    city: str | None,
    last_modified: str | None = "2019-01-01",
    state: str | None = "AA",
) -> dict:
    """Build a worklist line. The default ``last_modified`` makes it due for a refresh from both feeds."""
    return {
        "line_no": line_no,
        "city": city,
        "state_code": state,
        "sale_modified": last_modified,
        "sold_modified": last_modified,
    }


def make_landed_object(path: str, content: str | bytes) -> dict:
    """Build a landed object. Text content is gzipped; bytes are stored unchanged."""
    gz_bytes = gzip.compress(content.encode()) if isinstance(content, str) else content
    return {"object_path": path, "modified_at": START_TIME, "gz_bytes": gz_bytes}


def make_saved_model(
    model_id: int, test_mse: float | None, day_offset: int = 0, **overrides
) -> dict:
    """Build a saved linear model with nonzero weights only for bedroom count and state."""
    preprocessing = {
        "fill_values": [1.0] * 10,
        "centers": [0.0] * 10,
        "scales": [2.0] * 10,
    }
    model_params = {
        "intercept": 12.0,
        "weights": [0.0] * 5 + [0.2] + [0.0] * 3 + [0.1],
        "nodes": [],
    }
    metadata = {
        "model_id": model_id,
        "family": "linear",
        "trained_at": START_TIME + timedelta(days=day_offset),
        "test_mse": test_mse,
    }
    return {
        **metadata,
        "state_codes": ["AA", "BB"],
        **preprocessing,
        **model_params,
        **overrides,
    }


def make_account_form(
    form_id: int,
    username: str | None,
    email: str | None,
    kind: str = "register",
    **overrides,
) -> dict:
    """Build an account form whose submission time increases with ``form_id``."""
    fields = {
        "username": username,
        "email": email,
        "submitted_at": START_TIME + timedelta(seconds=form_id),
    }
    return {"form_id": form_id, "kind": kind, **fields, **overrides}


def make_nonlinear_dataset(
    num_rows: int, seed: int = 1, noise: float = 0.1
) -> pd.DataFrame:
    """Generate a dataset with standard normal features a, b and c, a ``fold`` column and a nonlinear label."""
    rng = np.random.default_rng(seed)
    pdf = pd.DataFrame(rng.normal(size=(num_rows, 3)), columns=["a", "b", "c"])
    label = 12 + pdf.a.abs() + 0.5 * pdf.b + rng.normal(0, noise, num_rows)
    return pdf.assign(
        row_id=seed * 1_000_000 + pdf.index,
        fold=(pdf.index % 5).astype("int32"),
        label=label,
    )
