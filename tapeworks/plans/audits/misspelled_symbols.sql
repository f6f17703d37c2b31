-- uses: complete_trades
WITH alphabets AS (
    SELECT string_agg(chr(code::INTEGER + 65248), '' ORDER BY code) AS wide,
           string_agg(chr(code::INTEGER), '' ORDER BY code) AS narrow
    FROM range(33, 127) codes(code)
), spellings AS (
    SELECT symbol, count(*) AS num_transactions, sum(size)::BIGINT AS total_volume
    FROM complete_trades
    GROUP BY symbol
)
SELECT symbol, first_value(symbol) OVER alike AS usual_symbol, num_transactions, total_volume
FROM spellings
WINDOW alike AS (
    PARTITION BY upper(trim(
        translate(symbol, (SELECT wide FROM alphabets), (SELECT narrow FROM alphabets)), ' '))
    ORDER BY num_transactions DESC, symbol
)
QUALIFY symbol <> usual_symbol
