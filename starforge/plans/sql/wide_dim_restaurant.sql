SELECT DISTINCT
  sha256(coalesce(restaurant_name, 'NA') || '||' || coalesce(street_address, 'NA') || '||' ||
         coalesce(zip, 'NA')) AS restaurant_key,
  restaurant_name, street_number, street_name, street_direction, street_type, street_unit,
  street_address, zip, latitude, longitude
FROM ({{clean_wide_silver}}) s
