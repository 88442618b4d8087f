SELECT * FROM ${retention_by_plan} WHERE plan_type IN ('free', 'pro', 'enterprise')
