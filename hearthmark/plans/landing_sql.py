"""DuckDB SQL equivalents of some :mod:`hearthmark.plans.landing` jobs; DuckDB cannot decompress gzip column values."""

from hearthmark.plans.common_sql import finite_or_null

LANDED_OFFERS = f"""
SELECT DISTINCT offer_id, property_id, nullif(prop_type, '') AS prop_type, {finite_or_null("year_built")} AS year_built,
    {finite_or_null("baths_full")} AS baths_full, {finite_or_null("baths_half")} AS baths_half,
    {finite_or_null("lot_size.size")} AS lot_size_size, nullif(lot_size.units, '') AS lot_size_units,
    {finite_or_null("building_size.size")} AS building_size_size, nullif(building_size.units, '') AS building_size_units,
    {finite_or_null("beds")} AS beds, nullif(address.line, '') AS address_line, address.city AS address_city,
    address.state_code AS address_state_code, {finite_or_null("address.lon")} AS address_lon,
    {finite_or_null("address.lat")} AS address_lat, {finite_or_null("list_price")} AS list_price, tags,
    make_timestamp(epoch_us(collected_at)) AS collected_at
FROM offers WHERE address.state_code <> '' AND address.city <> ''"""
