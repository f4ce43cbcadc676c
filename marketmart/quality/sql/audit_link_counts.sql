SELECT
    count(*) AS company_rows, count(exact_industry) AS linked_exactly,
    count(industry_name) AS linked_finally, count(*) - count(industry_name) AS unlinked
FROM linked_companies
