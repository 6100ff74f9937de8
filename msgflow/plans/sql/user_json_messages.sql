-- Every user row as one compact JSON object.
SELECT CAST(json_object('id', id, 'login_name', login_name) AS VARCHAR) AS value
FROM user_info
