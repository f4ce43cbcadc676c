-- Definitions that the statements in the sql folders build on (DuckDB).
WITH parsed_dates AS (
    SELECT text, CASE
        WHEN regexp_full_match(text, ' *\d{4}-\d{1,2}-\d{1,2} *') AND NOT contains(text, '0000-')
        THEN TRY_CAST(trim(text, ' ') AS DATE)
    END AS day
    FROM (
        SELECT trade_date AS text FROM stock_prices
        UNION SELECT trade_date FROM listing_prices
        UNION SELECT trade_date FROM price_corrections
        UNION SELECT report_date FROM labor_stats
    )
),
cleaned_names AS (
    SELECT raw, coalesce(array_to_string(list_transform(
        regexp_extract_all(trim(raw, ' '), '[\pL\pN]+|[^\pL\pN]+'),
        lambda run: upper(run[1]) || lower(run[2:])
    ), ''), '') AS cleaned
    FROM (
        SELECT long_name AS raw FROM companies
        UNION SELECT short_name FROM companies
        UNION SELECT long_name FROM new_listings
    )
    WHERE raw IS NOT NULL
),
prices AS (
    SELECT
        symbol, day AS trade_date, open_price, close_price, volume, received_at,
        close_price - open_price AS change,
        abs(change) / nullif(open_price, 0) AS move,
        100 * change / nullif(open_price, 0) AS percent,
        round(percent::DECIMAL(38, 10), 2)::DOUBLE AS reported_percent
    FROM stock_prices LEFT JOIN parsed_dates ON text = trade_date
),
corrections AS (
    SELECT
        correction_id, symbol, day AS trade_date, open_price, close_price, volume, issued_at,
        abs(close_price - open_price) / nullif(open_price, 0) AS move
    FROM price_corrections LEFT JOIN parsed_dates ON text = trade_date
),
labor AS (
    SELECT
        row_number() OVER (
            ORDER BY day, state_area, fips_code, population, labor_force, unemployment_rate,
                employment, unemployment
        ) AS report_id,
        labor_stats.* REPLACE (day AS report_date)
    FROM labor_stats LEFT JOIN parsed_dates ON text = report_date
),
company_rows AS (
    SELECT
        row_number() OVER (
            ORDER BY symbol, short_name, long_name, sector, industry, exchange_name, city,
                fulltime_employees, market_cap, revenue_growth, md5(long_business_summary)
        ) AS company_id,
        companies.*, short.cleaned AS clean_short_name, long.cleaned AS clean_long_name
    FROM companies
    LEFT JOIN cleaned_names short ON short.raw = short_name
    LEFT JOIN cleaned_names long ON long.raw = long_name
),
symbols AS (
    SELECT symbol, cleaned AS long_name, sector, city
    FROM (
        SELECT symbol, min(long_name) AS raw, min(sector) AS sector, min(city) AS city
        FROM companies GROUP BY symbol
    ) LEFT JOIN cleaned_names USING (raw)
),
facts AS (
    SELECT * FROM prices JOIN symbols USING (symbol) WHERE year(trade_date) BETWEEN 2000 AND 2030
),
fact_measures AS (
    SELECT
        symbol,
        round(avg(volume))::BIGINT AS average_daily_volume,
        sum(volume * open_price) / nullif(sum(volume), 0) AS vwap,
        sum(volume)::BIGINT AS total_volume
    FROM facts GROUP BY symbol
),
symbol_risks AS (
    SELECT
        symbol,
        stddev_samp(change) / nullif(avg(close_price), 0) AS volatility,
        CASE WHEN volatility > 0.02 THEN 'High' WHEN volatility > 0.01 THEN 'Moderate' ELSE 'Low'
        END AS risk_level
    FROM prices GROUP BY symbol
),
known_industries AS (
    SELECT industry AS industry_name, min(sector) AS sector_name
    FROM companies WHERE industry IS NOT NULL AND sector IS NOT NULL GROUP BY industry
),
linked_companies AS (
    SELECT
        own.*,
        (
            SELECT min(industry_name)
            FROM companies other JOIN known_industries ON industry_name = other.industry
            WHERE other.long_name = own.clean_long_name
        ) AS exact_industry,
        (
            SELECT min(known.industry_name)
            FROM companies other JOIN known_industries known
                ON upper(trim(known.industry_name, ' ')) = upper(trim(other.industry, ' '))
            WHERE upper(trim(other.long_name, ' ')) = upper(trim(own.long_name, ' '))
        ) AS industry_name
    FROM company_rows own
),
company_reports AS (
    SELECT
        row_number() OVER (ORDER BY company_id, report_id) AS fact_id,
        company_id, report_id AS state_id, symbol, state_area, market_cap, sector,
        TRY_CAST(unemployment_rate::VARCHAR AS DECIMAL(5, 2)) AS unemployment_rate,
        TRY_CAST(revenue_growth::VARCHAR AS DECIMAL(5, 2)) AS revenue_growth
    FROM company_rows JOIN labor ON city = state_area AND report_date = DATE '1976-01-01'
),
rate_buckets AS (
    SELECT
        TRY_CAST(round(unemployment_rate, 1) AS DECIMAL(3, 1)) AS unemployment_rate_bucket,
        count(*) AS pair_count,
        (round(avg((revenue_growth * 100)::BIGINT)) / 100)::DECIMAL(10, 2) AS average_revenue_growth
    FROM company_reports GROUP BY 1
),
overall_rates AS (
    SELECT
        date_trunc('month', report_date)::DATE AS month_start,
        100 * sum(unemployment) / nullif(sum(labor_force), 0) AS unemployment_rate,
        count(*) AS labor_rows
    FROM labor WHERE unemployment IS NOT NULL AND labor_force IS NOT NULL GROUP BY 1
),
price_events AS (
    SELECT
        row_number() OVER (ORDER BY trade_date, symbol, open_price, close_price) AS event_id,
        trade_date AS event_date, symbol AS event_name,
        CASE WHEN move > 0.05 THEN 'High Impact' ELSE 'Moderate Impact' END AS impact,
        open_price, close_price, abs(change) AS absolute_change
    FROM prices WHERE move > 0.005
),
first_versions AS (
    SELECT symbol, trade_date, open_price, close_price
    FROM prices WHERE move > 0.005 AND symbol IS NOT NULL AND trade_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY symbol, trade_date ORDER BY received_at DESC, open_price DESC, close_price DESC
    ) = 1
),
usable_corrections AS (
    SELECT * FROM corrections
    WHERE symbol IS NOT NULL AND trade_date IS NOT NULL AND move IS NOT NULL
),
event_history AS (
    SELECT
        symbol AS event_name, trade_date AS event_date,
        (row_number() OVER history)::INT AS version_no, open_price, close_price, valid_from,
        lead(valid_from, 1, DATE '2025-12-31') OVER history AS valid_to,
        lead(valid_from) OVER history IS NULL AS is_current
    FROM (
        SELECT *, coalesce(issued_at::DATE, DATE '2024-01-01') AS valid_from
        FROM (FROM first_versions UNION ALL BY NAME FROM usable_corrections)
        QUALIFY [open_price, close_price] IS DISTINCT FROM lag([open_price, close_price]) OVER (
            PARTITION BY symbol, trade_date ORDER BY issued_at NULLS FIRST, correction_id
        )
    )
    WINDOW history AS (
        PARTITION BY symbol, trade_date ORDER BY issued_at NULLS FIRST, correction_id
    )
),
moved_companies AS (
    SELECT company_id, symbol, if(move_id IS NULL, city, new_city) AS headquarters, move_id
    FROM company_rows LEFT JOIN (
        SELECT * FROM headquarters_moves
        QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY changed_at DESC, move_id DESC) = 1
    ) USING (symbol)
),
headquarters_stays AS (
    SELECT
        row_number() OVER (ORDER BY symbol, changed_at NULLS FIRST, move_id) AS stay_id, symbol,
        (row_number() OVER history)::INT AS version_no, new_city AS headquarters, move_id,
        changed_at::DATE AS valid_from, lead(changed_at::DATE) OVER history AS valid_to,
        lead(move_id) OVER history IS NULL AS is_current
    FROM (
        SELECT * FROM (
            SELECT symbol, city AS new_city FROM symbols WHERE symbol IS NOT NULL
            UNION ALL BY NAME SELECT * FROM headquarters_moves SEMI JOIN companies USING (symbol)
        )
        QUALIFY move_id IS NULL OR new_city IS DISTINCT FROM lag(new_city) OVER (
            PARTITION BY symbol ORDER BY changed_at NULLS FIRST, move_id
        )
    )
    WINDOW history AS (PARTITION BY symbol ORDER BY changed_at NULLS FIRST, move_id)
),
sector_leaders AS (
    SELECT
        sector,
        (row_number() OVER (
            PARTITION BY sector ORDER BY market_cap DESC NULLS FIRST, symbol, short_name, ebitda
        ))::INT AS rank_no,
        symbol, short_name, market_cap, ebitda
    FROM companies QUALIFY rank_no <= 5
),
table_sizes(table_name, row_count) AS (
    SELECT 'dim_time', DATE '2030-12-31' - DATE '2000-01-01' + 1
    UNION ALL SELECT 'dim_company', count(*) FROM companies
    UNION ALL SELECT 'dim_sector', count(DISTINCT sector) FROM companies
    UNION ALL SELECT 'dim_economic_sector', count(DISTINCT sector) FROM companies
    UNION ALL SELECT 'dim_industry', count(*) FROM known_industries
    UNION ALL SELECT 'dim_exchange', count(DISTINCT exchange_name) FROM companies
    UNION ALL SELECT 'dim_location', count(*) FROM labor_stats
    UNION ALL SELECT 'dim_state_labor', count(*) FROM labor_stats
    UNION ALL SELECT 'dim_risk', count(*) FROM symbol_risks
    UNION ALL SELECT 'dim_event', count(*) FROM price_events
    UNION ALL SELECT 'fact_stock', count(*) FROM facts
    UNION ALL SELECT 'fact_company_unemployment', count(*) FROM company_reports
),
feed_layouts(feed, kinds) AS (
    VALUES
        ('companies', [
            'text', 'text', 'text', 'text', 'text', 'text', 'text', 'int', 'text', 'bigint',
            'bigint', 'double'
        ]),
        ('prices', ['date', 'text', 'double', 'text', 'text', 'double', 'bigint']),
        ('labor', ['text', 'text', 'date', 'count', 'count', 'count', 'count', 'double'])
),
landed AS (
    SELECT *, 1 AS delivery FROM landing_records UNION ALL SELECT *, 2 FROM later_landing_records
),
trusted_files AS (
    SELECT delivery, feed, file_name FROM landed WHERE record_no <= 0 GROUP BY ALL
    HAVING bool_and(replace(coalesce(record_text, ''), '"', '') = CASE feed
        WHEN 'prices' THEN 'Date,Symbol,Close,High,Low,Open,Volume'
        WHEN 'companies' THEN 'Symbol,Shortname,Longname,Sector,Industry,Exchange,City,'
            || 'Fulltimeemployees,Longbusinesssummary,Marketcap,Ebitda,Revenuegrowth'
        WHEN 'labor' THEN 'FIPS Code,State/Area,Date,'
            || 'Total Civilian Non-Institutional Population in State/Area,'
            || 'Total Civilian Labor Force in State/Area,Total Employment in State/Area,'
            || 'Total Unemployment in State/Area,'
            || 'Percent (%) of Labor Force Unemployed in State/Area'
    END)
),
landed_pieces AS (
    SELECT
        *, regexp_extract_all(record_text || ',', '("([^"]|"")*"|[^",\r\n]*),') AS pieces,
        CASE
            WHEN kinds IS NULL THEN 'unknown_feed'
            WHEN array_to_string(pieces, '') <> record_text || ',' THEN 'broken_quoting'
            WHEN len(pieces) <> len(kinds) THEN 'field_count'
        END AS damage
    FROM landed LEFT JOIN feed_layouts USING (feed)
    WHERE record_no > 0 AND record_text <> ''
),
landed_fields AS (
    SELECT
        delivery, file_name, record_id, feed,
        position, kinds[position] AS kind, pieces[position][:-2] AS piece,
        nullif(if(starts_with(piece, '"'), replace(piece[2:-2], '""', '"'), piece), '') AS text,
        nullif(if(kind = 'count', replace(trim(text, ' '), ',', ''), trim(text, ' ')), '') AS bare,
        bare IS NULL OR CASE kind
            WHEN 'text' THEN true
            WHEN 'double' THEN regexp_full_match(bare, '-?\d+(\.\d+)?')
            WHEN 'bigint' THEN regexp_full_match(bare, '-?\d+')
                AND TRY_CAST(bare AS BIGINT) IS NOT NULL
            WHEN 'date' THEN regexp_full_match(bare, '\d{4}-\d{1,2}-\d{1,2}')
                AND bare >= '0001' AND TRY_CAST(bare AS DATE) IS NOT NULL
            ELSE regexp_full_match(bare, '-?\d+') AND TRY_CAST(bare AS INT) IS NOT NULL
        END AS is_valid
    FROM (
        SELECT *, unnest(range(1, len(kinds) + 1)) AS position
        FROM landed_pieces WHERE damage IS NULL
    )
),
valid_records AS MATERIALIZED (
    SELECT
        delivery, record_id, feed, (delivery, feed, file_name) IN (FROM trusted_files) AS is_posted,
        list(text ORDER BY position) AS field, list(bare ORDER BY position) AS bare
    FROM landed_fields GROUP BY delivery, record_id, feed, file_name HAVING bool_and(is_valid)
),
valid_prices AS MATERIALIZED (
    SELECT
        field[2] AS symbol, bare[1]::DATE AS trade_date, bare[6]::DOUBLE AS open_price,
        bare[3]::DOUBLE AS close_price, bare[7]::BIGINT AS volume, delivery, is_posted
    FROM valid_records WHERE feed = 'prices'
),
valid_labor AS MATERIALIZED (
    SELECT
        field[1] AS fips_code, field[2] AS state_area, bare[3]::DATE AS report_date,
        bare[4]::INT AS population, bare[5]::INT AS labor_force, bare[6]::INT AS employment,
        bare[7]::INT AS unemployment, bare[8]::DOUBLE AS unemployment_rate, delivery, is_posted
    FROM valid_records WHERE feed = 'labor'
),
record_pieces AS (FROM landed_pieces WHERE delivery = 1),
record_fields AS (SELECT * EXCLUDE (delivery, file_name) FROM landed_fields WHERE delivery = 1),
accepted_records AS (FROM valid_records WHERE delivery = 1),
delivered_prices AS (SELECT * EXCLUDE (delivery, is_posted) FROM valid_prices WHERE delivery = 1),
delivered_labor AS (SELECT * EXCLUDE (delivery, is_posted) FROM valid_labor WHERE delivery = 1),
posted_prices AS (SELECT * EXCLUDE (is_posted) FROM valid_prices WHERE is_posted),
posted_labor AS (SELECT * EXCLUDE (delivery, is_posted) FROM valid_labor WHERE is_posted)
