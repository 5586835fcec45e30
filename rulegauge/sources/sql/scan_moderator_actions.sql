SELECT * FROM moderator_actions
