SELECT message_id, member, value FROM {{message_members}}
