-- Runs awaiting the company, status compared exactly.
SELECT id, flow_id, status, current_node FROM flow_runs WHERE status = 'awaiting_company'
