SELECT * FROM hits WHERE moderator_decision = 'accept'
