-- uses: stocks, completions
SELECT game_name, force, research, data_name, completions.ig_tick AS research_tick,
    max(stocks.ig_tick) AS stock_tick, arg_max(stock, stocks.ig_tick) AS stock
FROM completions
JOIN stocks USING (game_name, force)
WHERE data_type = 'SOLID' AND stocks.ig_tick <= completions.ig_tick
GROUP BY ALL
