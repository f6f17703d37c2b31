SELECT symbol,
       (SELECT coalesce(sum(num_transactions), 0)::BIGINT
        FROM minute_aggregates b
        WHERE b.symbol = asked.symbol
          AND minute_start >= '2024-01-30 09:29:00+00'
          AND minute_start < '2024-01-30 11:29:00+00') AS num_trades
FROM unnest(['ETHUSD', 'ADAUSD', 'DOGEUSD', 'SOLUSD', 'NOSUCHUSD']) asked(symbol)
