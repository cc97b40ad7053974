-- uses: refresh_gold_layer, monthly_revenue_trend, revenue_by_region, product_profitability, top_customers
-- uses: churn_by_contract, high_risk_watchlist, ltv_by_segment, yearly_performance
SELECT table_name AS view_name, 'table' AS kind, row_count FROM refresh_gold_layer
UNION ALL SELECT 'monthly_revenue_trend', 'kpi', count(*) FROM monthly_revenue_trend
UNION ALL SELECT 'revenue_by_region', 'kpi', count(*) FROM revenue_by_region
UNION ALL SELECT 'product_profitability', 'kpi', count(*) FROM product_profitability
UNION ALL SELECT 'top_customers', 'kpi', count(*) FROM top_customers
UNION ALL SELECT 'churn_by_contract', 'kpi', count(*) FROM churn_by_contract
UNION ALL SELECT 'high_risk_watchlist', 'kpi', count(*) FROM high_risk_watchlist
UNION ALL SELECT 'ltv_by_segment', 'kpi', count(*) FROM ltv_by_segment
UNION ALL SELECT 'yearly_performance', 'kpi', count(*) FROM yearly_performance
