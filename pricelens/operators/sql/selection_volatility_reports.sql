SELECT * FROM slevels
