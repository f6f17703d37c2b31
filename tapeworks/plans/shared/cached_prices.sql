SELECT cache_key,
       CASE WHEN regexp_full_match(
                trim(cache_value), '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|-?Infinity')
            THEN try_cast(trim(cache_value) AS DOUBLE) END AS price
FROM price_cache
