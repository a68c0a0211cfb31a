-- What the campaign's name encodes.
string_split(campaign, '_')[2] AS geo,
string_split(campaign, '_')[4] AS campaign_type,
string_split(campaign, '_')[5] AS campaign_subtype
