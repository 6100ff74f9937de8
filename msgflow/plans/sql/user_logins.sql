-- User ids and login names, one row per user.
SELECT id, login_name FROM user_info
